-- include: feed_first
, paid AS (
  SELECT reg_no, upper(regexp_replace(product_cd, '^\s+|\s+$', '', 'g')) AS product, CAST(txn_ts AS DATE) AS day, txn_ts, txn_id, unit_price
  FROM kept WHERE NOT cancelled
),
prices AS (
  SELECT reg_no, product, day, unit_price AS price FROM paid WHERE product IN ('GSL', 'DSL', 'LPG', 'KRS', 'PGS')
  QUALIFY row_number() OVER (PARTITION BY reg_no, product, day ORDER BY txn_ts DESC, txn_id DESC) = 1
),
district AS (
  SELECT dbr_reg_no AS reg_no, substr(h_code, 1, 5) AS gungu_cd FROM station_master
  QUALIFY row_number() OVER (PARTITION BY dbr_reg_no ORDER BY upd_dttm DESC) = 1
),
placed AS (SELECT p.*, gungu_cd FROM prices p LEFT JOIN district USING (reg_no)),
rivals AS (
  SELECT a.reg_no, a.product, a.day, b.reg_no AS rival, arg_max(b.price, b.day) AS rival_price
  FROM placed a JOIN placed b ON a.gungu_cd = b.gungu_cd AND a.product = b.product AND b.day <= a.day AND a.reg_no <> b.reg_no
  GROUP BY ALL
)
SELECT p.reg_no, p.product, p.day, p.price, count(rival) AS n_rivals, count(*) FILTER (r.rival_price < p.price) AS n_cheaper,
       avg(r.rival_price) AS rival_price, p.price - avg(r.rival_price) AS price_diff
FROM placed p LEFT JOIN rivals r ON r.reg_no = p.reg_no AND r.product = p.product AND r.day = p.day
GROUP BY p.reg_no, p.product, p.day, p.price
