-- include: facts_clean scored_rows station_counts
SELECT reg_no, regular_n0 AS regular_n, regular_n1 AS regular_y,
       CAST(regular_n1 AS DOUBLE) / (regular_n0 + regular_n1) AS regular_rto
FROM counts WHERE regular_n0 + regular_n1 > 0
