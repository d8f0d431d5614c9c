-- The 18-column station report for 202612 with the rule scorers.
med AS (
  SELECT median(regular_rto) AS regular_std_rto, median(commute_rto) AS commute_std_rto,
         median(full_rto) AS full_std_rto, median(week_end_rto) AS weekend_std_rto
  FROM shares
),
profile AS (
  SELECT '202612' AS md_yearmonth, s.reg_no, substr(m.h_code, 1, 5) AS gungu_cd,
         sa.app_amt, sa.app_cnt, sa.avg_app_amt, sa.avg_app_cnt, sa.avg_oil_amt,
         sa.avg_oil_prc, sa.oil_prc_diff,
         s.commute_rto, s.full_rto, s.week_end_rto, s.regular_rto,
         med.commute_std_rto, med.full_std_rto, med.weekend_std_rto, med.regular_std_rto
  FROM shares s
  JOIN station_master m ON m.dbr_reg_no = s.reg_no
  LEFT JOIN sales sa ON sa.reg_no = s.reg_no
  CROSS JOIN med
)
