-- include: facts_clean scored_rows station_counts segment_shares sales_cte profile_rows
, latest AS (
  SELECT dbr_reg_no AS reg_no, brand_cd FROM (
    SELECT dbr_reg_no, brand_cd,
           row_number() OVER (PARTITION BY dbr_reg_no ORDER BY upd_dttm DESC, brand_cd DESC NULLS LAST) AS rn
    FROM station_master
  ) WHERE rn = 1
), st AS (
  SELECT DISTINCT reg_no, regular_rto, commute_rto, full_rto, week_end_rto, app_amt FROM profile
)
SELECT l.brand_cd, count(*) AS n_stations, avg(regular_rto) AS mean_regular_rto,
       avg(commute_rto) AS mean_commute_rto, avg(full_rto) AS mean_full_rto,
       avg(week_end_rto) AS mean_week_end_rto, CAST(sum(app_amt) AS BIGINT) AS app_amt
FROM st JOIN latest l ON l.reg_no = st.reg_no
GROUP BY l.brand_cd
