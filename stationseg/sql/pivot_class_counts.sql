-- include: facts_clean scored_rows station_counts axis_counts
SELECT axis, reg_no, n0, n1 FROM pivoted
