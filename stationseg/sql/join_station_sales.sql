-- include: facts_clean scored_rows station_counts segment_shares sales_cte
SELECT s.reg_no, substr(m.h_code, 1, 5) AS gungu_cd, s.regular_rto, s.commute_rto, s.full_rto, s.week_end_rto,
       sa.app_amt, sa.app_cnt, sa.avg_app_amt, sa.avg_app_cnt, sa.avg_oil_amt, sa.avg_oil_prc, sa.oil_prc_diff
FROM shares s JOIN station_master m ON m.dbr_reg_no = s.reg_no
LEFT JOIN sales sa ON sa.reg_no = s.reg_no
