-- Eligible rows with member totals, axis features and rule flags.
totals AS (
  SELECT member_no, CAST(sum(app_cnt) AS BIGINT) AS total_app_cnt
  FROM ms WHERE member_no IS NOT NULL GROUP BY member_no
),
elig AS (
  SELECT e.*, t.total_app_cnt
  FROM ms e LEFT JOIN totals t ON e.member_no = t.member_no
  WHERE e.app_cnt >= 6 AND e.avg_oil_amt >= 8 AND e.avg_oil_amt <= 80
),
feat AS (
  SELECT *,
         CAST(max_reg_use_cnt AS DOUBLE) / NULLIF(total_app_cnt, 0) AS max_reg_use_rto,
         CAST(commute AS DOUBLE) / NULLIF(all_day, 0) AS commute_rto,
         CAST(weekend AS DOUBLE) / NULLIF(weekend + weekday, 0) AS holy_rto
  FROM elig
),
okf AS (
  SELECT *,
         use_reg_cnt IS NOT NULL AND max_reg_use_cnt IS NOT NULL AND max_reg_use_rto IS NOT NULL AS ok_regular,
         commute IS NOT NULL AND all_day IS NOT NULL AND commute_rto IS NOT NULL AS ok_commute,
         coalesce(isfinite(avg_app_amt) AND isfinite(avg_oil_amt) AND isfinite(oil_prc_diff) AND isfinite(avg_oil_prc), false) AS ok_full,
         weekday IS NOT NULL AND weekend IS NOT NULL AND holy_rto IS NOT NULL AS ok_weekend
  FROM feat
),
flags AS (
  SELECT *,
         CASE WHEN ok_regular THEN CAST(max_reg_use_rto >= 0.7 AS INTEGER) END AS flag_regular,
         CASE WHEN ok_commute THEN CAST(commute_rto >= 0.5 AS INTEGER) END AS flag_commute,
         CASE WHEN ok_full THEN CAST(avg_oil_amt >= 35 AS INTEGER) END AS flag_full,
         CASE WHEN ok_weekend THEN CAST(holy_rto >= 0.5 AS INTEGER) END AS flag_weekend
  FROM okf
)
