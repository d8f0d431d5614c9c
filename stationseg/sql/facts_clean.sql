-- The fact table with NaN read as NULL.
ms AS (
  SELECT reg_no, app_amt, app_cnt, all_day, member_no, weekday, weekend,
         CASE WHEN isnan(avg_app_amt) THEN NULL ELSE avg_app_amt END AS avg_app_amt,
         CASE WHEN isnan(avg_oil_amt) THEN NULL ELSE avg_oil_amt END AS avg_oil_amt,
         CASE WHEN isnan(avg_oil_prc) THEN NULL ELSE avg_oil_prc END AS avg_oil_prc,
         commute,
         CASE WHEN isnan(gungu_avg_prc) THEN NULL ELSE gungu_avg_prc END AS gungu_avg_prc,
         max_reg_use_cnt,
         CASE WHEN isnan(oil_amt) THEN NULL ELSE oil_amt END AS oil_amt,
         CASE WHEN isnan(oil_prc_diff) THEN NULL ELSE oil_prc_diff END AS oil_prc_diff,
         use_reg_cnt
  FROM member_station
)
