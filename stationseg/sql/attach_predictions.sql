-- include: facts_clean scored_rows
SELECT reg_no, member_no, flag_regular, flag_commute, flag_full, flag_weekend FROM flags
