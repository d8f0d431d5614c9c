-- include: facts_clean scored_rows station_counts axis_counts
SELECT axis, reg_no, n0, n1, CAST(n1 AS DOUBLE) / (n0 + n1) AS share FROM pivoted
