-- include: feed_first
, pairs AS (
  SELECT reg_no, member_no, count(*) AS app_cnt, sum(amount)::BIGINT AS app_amt, sum(litres) AS oil_amt,
         count(*) FILTER (hour(txn_ts) IN (7, 8, 18, 19)) AS commute,
         count(*) FILTER (isodow(txn_ts) >= 6) AS weekend, count(*) FILTER (isodow(txn_ts) < 6) AS weekday
  FROM kept WHERE NOT cancelled AND member_no IS NOT NULL AND amount IS NOT NULL AND litres > 0
  GROUP BY reg_no, member_no
),
members AS (SELECT member_no, count(*) AS use_reg_cnt, max(app_cnt) AS max_reg_use_cnt FROM pairs GROUP BY member_no),
district AS (
  SELECT dbr_reg_no AS reg_no, substr(h_code, 1, 5) AS gungu_cd FROM station_master
  QUALIFY row_number() OVER (PARTITION BY dbr_reg_no ORDER BY upd_dttm DESC) = 1
),
price AS (
  SELECT gungu_cd, sum(app_amt) / sum(oil_amt) AS gungu_avg_prc
  FROM pairs JOIN district USING (reg_no) WHERE gungu_cd IS NOT NULL GROUP BY gungu_cd
)
SELECT p.reg_no, app_amt, app_cnt, app_cnt AS all_day, p.member_no, weekday, weekend, app_amt / app_cnt AS avg_app_amt,
       oil_amt / app_cnt AS avg_oil_amt, app_amt / oil_amt AS avg_oil_prc, commute, gungu_avg_prc, max_reg_use_cnt, oil_amt,
       app_amt / oil_amt - gungu_avg_prc AS oil_prc_diff, use_reg_cnt
FROM pairs p JOIN members m ON m.member_no = p.member_no
LEFT JOIN district d ON d.reg_no = p.reg_no LEFT JOIN price USING (gungu_cd)
