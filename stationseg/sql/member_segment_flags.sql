-- include: facts_clean scored_rows
SELECT member_no, count(*) AS n_eligible,
       max(flag_regular) AS is_regular, max(flag_commute) AS is_commute,
       max(flag_full) AS is_full, max(flag_weekend) AS is_weekend
FROM flags WHERE member_no IS NOT NULL GROUP BY member_no
