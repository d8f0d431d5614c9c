-- Per-station sums and plain means over all fact rows.
sales AS (
  SELECT reg_no,
         CAST(coalesce(sum(app_amt), 0) AS BIGINT) AS app_amt,
         CAST(coalesce(sum(app_cnt), 0) AS BIGINT) AS app_cnt,
         avg(avg_app_amt) AS avg_app_amt, avg(app_cnt) AS avg_app_cnt,
         avg(avg_oil_amt) AS avg_oil_amt, avg(avg_oil_prc) AS avg_oil_prc,
         avg(oil_prc_diff) AS oil_prc_diff
  FROM ms GROUP BY reg_no
)
