-- include: facts_clean scored_rows station_counts segment_shares
SELECT count(*) AS n_stations, median(regular_rto) AS regular_std_rto,
       median(commute_rto) AS commute_std_rto, median(full_rto) AS full_std_rto,
       median(week_end_rto) AS weekend_std_rto
FROM shares
