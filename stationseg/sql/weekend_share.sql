-- include: facts_clean scored_rows station_counts
SELECT reg_no, weekend_n0 AS weekday_n, weekend_n1 AS weekend_n,
       CAST(weekend_n1 AS DOUBLE) / (weekend_n0 + weekend_n1) AS week_end_rto
FROM counts WHERE weekend_n0 + weekend_n1 > 0
