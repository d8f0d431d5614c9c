-- include: facts_clean scored_rows
SELECT reg_no, member_no, max_reg_use_cnt, total_app_cnt, max_reg_use_rto FROM feat
