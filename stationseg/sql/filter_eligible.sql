-- include: facts_clean
SELECT * FROM ms WHERE app_cnt >= 6 AND avg_oil_amt >= 8 AND avg_oil_amt <= 80
