-- include: facts_clean scored_rows
SELECT 'commute' AS axis, reg_no, flag_commute AS result, count(*) AS n
FROM flags WHERE flag_commute IS NOT NULL GROUP BY reg_no, flag_commute
UNION ALL
SELECT 'full', reg_no, flag_full, count(*) FROM flags WHERE flag_full IS NOT NULL GROUP BY reg_no, flag_full
UNION ALL
SELECT 'weekend', reg_no, flag_weekend, count(*) FROM flags WHERE flag_weekend IS NOT NULL GROUP BY reg_no, flag_weekend
