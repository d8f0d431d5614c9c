-- include: facts_clean
, k AS (SELECT member_no, count(DISTINCT reg_no) AS k FROM ms WHERE member_no IS NOT NULL GROUP BY member_no)
SELECT k, count(*) AS n_members FROM k GROUP BY k
