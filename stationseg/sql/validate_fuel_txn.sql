-- include: nothing
, a AS (SELECT DISTINCT txn_id FROM fuel_txn WHERE apprv_cd = 'A')
SELECT 'repeated_txn' AS check_name, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n_rows
  FROM (SELECT count(*) AS c FROM fuel_txn GROUP BY txn_id)
UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE recv_ts > txn_ts + INTERVAL 2 HOUR) FROM fuel_txn
UNION ALL SELECT 'early_arrival', count(*) FILTER (WHERE recv_ts < txn_ts) FROM fuel_txn
UNION ALL SELECT 'bad_product', count(*) FILTER (WHERE upper(trim(product_cd)) IS NULL
                                                  OR upper(trim(product_cd)) NOT IN ('GSL', 'DSL', 'LPG', 'KRS', 'PGS')) FROM fuel_txn
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM fuel_txn
UNION ALL SELECT 'zero_litres', count(*) FILTER (WHERE litres <= 0) FROM fuel_txn
UNION ALL SELECT 'orphan_cancel', count(*) FILTER (WHERE apprv_cd = 'C'
                                                    AND (orig_txn_id IS NULL OR orig_txn_id NOT IN (SELECT txn_id FROM a))) FROM fuel_txn
UNION ALL SELECT 'null_member', count(*) FILTER (WHERE member_no IS NULL) FROM fuel_txn
