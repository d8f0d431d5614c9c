-- include: facts_clean scored_rows station_counts segment_shares
SELECT s.reg_no, substr(m.h_code, 1, 5) AS gungu_cd, s.regular_rto, s.commute_rto, s.full_rto, s.week_end_rto
FROM shares s JOIN station_master m ON m.dbr_reg_no = s.reg_no
