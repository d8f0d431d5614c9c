-- include: facts_clean scored_rows station_counts
SELECT reg_no, commute_n0 AS all_day_n, commute_n1 AS commute_n,
       CAST(commute_n1 AS DOUBLE) / (commute_n0 + commute_n1) AS commute_rto
FROM counts WHERE commute_n0 + commute_n1 > 0
