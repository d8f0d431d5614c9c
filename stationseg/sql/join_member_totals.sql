-- include: facts_clean scored_rows
SELECT reg_no, member_no, use_reg_cnt, app_cnt, max_reg_use_cnt, total_app_cnt FROM elig
