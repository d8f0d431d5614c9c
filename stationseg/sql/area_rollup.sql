-- include: facts_clean scored_rows station_counts segment_shares sales_cte profile_rows report_stations
, j AS (
  SELECT substr(rs.gungu_cd, 1, 2) AS sido_cd, rs.gungu_cd, a.sido_nm, a.gungu_nm, rs.app_amt, rs.regular_rto
  FROM rs JOIN area_codes a ON a.h_code = rs.gungu_cd || '00000'
)
SELECT CASE grouping(sido_cd, gungu_cd) WHEN 0 THEN 'gungu' WHEN 1 THEN 'sido' ELSE 'all' END AS level,
       sido_cd, gungu_cd,
       CASE WHEN grouping(sido_cd, gungu_cd) <= 1 THEN max(sido_nm) END AS sido_nm,
       CASE WHEN grouping(sido_cd, gungu_cd) = 0 THEN max(gungu_nm) END AS gungu_nm,
       count(*) AS n_stations, CAST(sum(app_amt) AS BIGINT) AS app_amt, avg(regular_rto) AS avg_regular_rto
FROM j GROUP BY ROLLUP (sido_cd, gungu_cd)
