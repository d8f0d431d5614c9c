-- Each axis's ordered feature list for every row scorable on that axis.
asm AS (
  SELECT 'regular' AS axis, reg_no, member_no,
         [CAST(use_reg_cnt AS DOUBLE), CAST(max_reg_use_cnt AS DOUBLE), max_reg_use_rto] AS features
  FROM flags WHERE ok_regular
  UNION ALL
  SELECT 'commute', reg_no, member_no, [CAST(commute AS DOUBLE), CAST(all_day AS DOUBLE), commute_rto]
  FROM flags WHERE ok_commute
  UNION ALL
  SELECT 'full', reg_no, member_no, [avg_app_amt, avg_oil_amt, oil_prc_diff, avg_oil_prc]
  FROM flags WHERE ok_full
  UNION ALL
  SELECT 'weekend', reg_no, member_no, [CAST(weekday AS DOUBLE), CAST(weekend AS DOUBLE), holy_rto]
  FROM flags WHERE ok_weekend
)
