-- include: facts_clean scored_rows
SELECT reg_no, member_no,
       CASE WHEN commute IS NULL OR all_day IS NULL THEN NULL
            WHEN all_day <> 0 THEN CAST(commute AS DOUBLE) / all_day
            WHEN commute <> 0 THEN 0.0
            ELSE CAST('NaN' AS DOUBLE) END AS commute_clean,
       CASE WHEN weekend IS NULL OR weekday IS NULL THEN NULL
            WHEN weekend + weekday <> 0 THEN CAST(weekend AS DOUBLE) / (weekend + weekday)
            WHEN weekend <> 0 THEN 0.0
            ELSE CAST('NaN' AS DOUBLE) END AS holy_clean
FROM elig
