-- The feed with one row per txn_id, the earliest arrival.
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY recv_ts) AS rn FROM fuel_txn
  ) WHERE rn = 1
),
kept AS (
  SELECT f.*, EXISTS (SELECT 1 FROM firsts c WHERE c.apprv_cd = 'C' AND c.orig_txn_id = f.txn_id) AS cancelled
  FROM firsts f WHERE f.apprv_cd = 'A'
)
