-- include: facts_clean scored_rows
SELECT reg_no, member_no, substr(md5(concat_ws(':', '1', reg_no, member_no)), 1, 4) < '4ccd' AS is_test
FROM elig
