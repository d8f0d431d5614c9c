-- include: facts_clean scored_rows
SELECT reg_no, member_no, max_reg_use_cnt, app_cnt,
       CAST(max_reg_use_cnt AS DOUBLE) / NULLIF(app_cnt, 0) AS max_reg_use_rto
FROM elig
