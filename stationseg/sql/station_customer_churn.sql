-- include: customers_by_month
SELECT reg_no, sum(k)::BIGINT AS n_kept, sum(w)::BIGINT AS n_new, sum(l)::BIGINT AS n_lost, sum(s)::BIGINT AS n_switched,
       sum(k) / NULLIF(sum(k) + sum(l), 0) AS kept_rto
FROM (
  SELECT reg_no, 1 AS k, 0 AS w, 0 AS l, 0 AS s FROM kept
  UNION ALL SELECT reg_no, 0, 1, 0, 0 FROM won
  UNION ALL SELECT reg_no, 0, 0, 1, CAST(member_no IN (SELECT member_no FROM won) AS INTEGER) FROM lost
) GROUP BY reg_no
