-- include: facts_clean scored_rows station_counts segment_shares sales_cte profile_rows
SELECT * FROM profile
