-- include: facts_clean scored_rows
SELECT reg_no, flag_regular AS result, count(DISTINCT member_no) AS n
FROM flags WHERE flag_regular IS NOT NULL AND member_no IS NOT NULL
GROUP BY reg_no, flag_regular
