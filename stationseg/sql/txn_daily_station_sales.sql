-- include: feed_first
SELECT reg_no, CAST(txn_ts AS DATE) AS day,
       count(*) FILTER (WHERE NOT cancelled) AS n_visits,
       sum(litres) FILTER (WHERE NOT cancelled) AS litres,
       CAST(sum(amount) FILTER (WHERE NOT cancelled) AS BIGINT) AS amount,
       count(*) FILTER (WHERE NOT cancelled AND upper(trim(product_cd)) = 'DSL') AS n_diesel,
       count(*) FILTER (WHERE cancelled) AS n_cancelled
FROM kept GROUP BY reg_no, CAST(txn_ts AS DATE)
HAVING count(*) FILTER (WHERE NOT cancelled) > 0
