-- include: facts_clean scored_rows
SELECT reg_no, member_no, holy_rto,
       CAST(holy_rto >= 0.9 AS INTEGER) AS flag_score,
       CAST(holy_rto > 0.9 AS INTEGER) AS flag_eval
FROM feat WHERE holy_rto IS NOT NULL
