-- include: facts_clean
, c AS (
  SELECT member_no, count(DISTINCT reg_no) AS calc_use_reg_cnt, max(app_cnt) AS calc_max_reg_use_cnt
  FROM ms WHERE member_no IS NOT NULL GROUP BY member_no
)
SELECT c.member_no, c.calc_use_reg_cnt, c.calc_max_reg_use_cnt,
       count(*) FILTER (WHERE f.use_reg_cnt IS NULL OR f.max_reg_use_cnt IS NULL
                          OR f.use_reg_cnt <> c.calc_use_reg_cnt OR f.max_reg_use_cnt <> c.calc_max_reg_use_cnt) AS n_mismatch
FROM ms f JOIN c ON f.member_no = c.member_no
GROUP BY c.member_no, c.calc_use_reg_cnt, c.calc_max_reg_use_cnt
HAVING n_mismatch > 0
