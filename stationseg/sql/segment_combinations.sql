-- include: facts_clean scored_rows
SELECT flag_regular AS regular, flag_commute AS commute, flag_full AS "full", flag_weekend AS weekend,
       count(*) AS n_rows, count(DISTINCT member_no) AS n_members, count(DISTINCT reg_no) AS n_stations
FROM flags
WHERE flag_regular IS NOT NULL AND flag_commute IS NOT NULL AND flag_full IS NOT NULL AND flag_weekend IS NOT NULL
GROUP BY flag_regular, flag_commute, flag_full, flag_weekend
