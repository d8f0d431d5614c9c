-- include: facts_clean scored_rows
SELECT member_no, total_app_cnt FROM totals
