-- include: facts_clean scored_rows assembled
SELECT axis, reg_no, member_no, features FROM asm
