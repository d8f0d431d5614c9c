-- include: facts_clean
, fixed AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(reg_no, '[0-9]{1,9}') THEN lpad(reg_no, 10, '0') ELSE reg_no END AS reg_no) FROM ms
),
top AS (
  SELECT * FROM fixed WHERE member_no IS NOT NULL
  QUALIFY app_cnt = max(app_cnt) OVER (PARTITION BY reg_no, member_no)
),
pairs AS (
  SELECT reg_no, member_no, max(app_amt) AS app_amt, max(app_cnt) AS app_cnt, max(all_day) AS all_day, max(weekday) AS weekday,
         max(weekend) AS weekend, max(avg_app_amt) AS avg_app_amt, max(avg_oil_amt) AS avg_oil_amt, max(avg_oil_prc) AS avg_oil_prc,
         max(commute) AS commute, max(gungu_avg_prc) AS gungu_avg_prc, max(oil_amt) AS oil_amt, max(oil_prc_diff) AS oil_prc_diff
  FROM top GROUP BY reg_no, member_no
)
SELECT reg_no, app_amt, app_cnt, all_day, member_no, weekday, weekend, avg_app_amt, avg_oil_amt, avg_oil_prc, commute, gungu_avg_prc,
       max(app_cnt) OVER (PARTITION BY member_no) AS max_reg_use_cnt, oil_amt, oil_prc_diff, count(*) OVER (PARTITION BY member_no) AS use_reg_cnt
FROM pairs
UNION ALL
SELECT reg_no, app_amt, app_cnt, all_day, member_no, weekday, weekend, avg_app_amt, avg_oil_amt, avg_oil_prc, commute, gungu_avg_prc,
       max_reg_use_cnt, oil_amt, oil_prc_diff, use_reg_cnt
FROM fixed WHERE member_no IS NULL
