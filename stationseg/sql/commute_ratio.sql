-- include: facts_clean scored_rows
SELECT reg_no, member_no, commute, all_day, commute_rto FROM feat
