-- include: facts_clean
, d AS (
  SELECT DISTINCT dbr_reg_no, substr(h_code, 1, 5) AS gungu_cd FROM station_master WHERE h_code IS NOT NULL
)
SELECT d.gungu_cd, count(*) AS n_rows,
       sum(CASE WHEN f.oil_amt > 0 THEN f.app_amt END) / sum(CASE WHEN f.oil_amt > 0 THEN f.oil_amt END) AS calc_price,
       avg(f.gungu_avg_prc) AS stored_price
FROM ms f JOIN d ON f.reg_no = d.dbr_reg_no
GROUP BY d.gungu_cd
