-- Hold-out confusion counts of the rule classes against the thresholded axis ratios.
probs AS (
  SELECT 'regular' AS axis, reg_no, member_no, flag_regular AS actual, max_reg_use_rto AS p FROM flags WHERE ok_regular
  UNION ALL SELECT 'commute', reg_no, member_no, flag_commute, commute_rto FROM flags WHERE ok_commute
  UNION ALL SELECT 'full', reg_no, member_no, flag_full, avg_oil_amt / 80.0 FROM flags WHERE ok_full
  UNION ALL SELECT 'weekend', reg_no, member_no, flag_weekend, holy_rto FROM flags WHERE ok_weekend
),
test AS (
  SELECT * FROM probs WHERE substr(md5(concat_ws(':', '1', reg_no, member_no)), 1, 4) < '4ccd'
),
grid AS (
  SELECT axis, actual, predicted
  FROM (VALUES ('regular'), ('commute'), ('full'), ('weekend')) a(axis),
       (VALUES (0), (1)) b(actual), (VALUES (0), (1)) c(predicted)
),
cm AS (
  SELECT g.axis, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
         count(t.axis) AS n
  FROM grid g LEFT JOIN test t
    ON t.axis = g.axis AND t.actual = g.actual AND CAST(t.p > 0.9 AS INTEGER) = g.predicted
  GROUP BY g.axis, g.actual, g.predicted
)
