-- include: facts_clean
SELECT reg_no, count(*) AS n_rows,
       count(*) FILTER (WHERE avg_oil_amt IS NOT NULL AND app_cnt < 6) AS n_few_visits,
       count(*) FILTER (WHERE app_cnt >= 6 AND avg_oil_amt < 8) AS n_low_litres,
       count(*) FILTER (WHERE app_cnt >= 6 AND avg_oil_amt > 80) AS n_high_litres,
       count(*) FILTER (WHERE app_cnt >= 6 AND avg_oil_amt >= 8 AND avg_oil_amt <= 80) AS n_eligible
FROM ms GROUP BY reg_no
