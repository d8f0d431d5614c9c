-- include: facts_clean scored_rows station_counts
SELECT reg_no, full_n0 AS chip_n, full_n1 AS full_n,
       CAST(full_n1 AS DOUBLE) / (full_n0 + full_n1) AS full_rto
FROM counts WHERE full_n0 + full_n1 > 0
