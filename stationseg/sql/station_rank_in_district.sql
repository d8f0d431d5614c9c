-- include: facts_clean scored_rows station_counts segment_shares sales_cte profile_rows report_stations
SELECT reg_no, gungu_cd, app_amt,
       CAST(rank() OVER (PARTITION BY gungu_cd ORDER BY app_amt DESC) AS INTEGER) AS sales_rank,
       count(*) OVER (PARTITION BY gungu_cd) AS n_in_district
FROM rs WHERE gungu_cd IS NOT NULL
