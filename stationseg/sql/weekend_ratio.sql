-- include: facts_clean scored_rows
SELECT reg_no, member_no, weekday, weekend, holy_rto FROM feat
