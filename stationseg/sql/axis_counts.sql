-- Long form of the station counts: one row per axis and station with a counted row.
pivoted AS (
  SELECT 'regular' AS axis, reg_no, regular_n0 AS n0, regular_n1 AS n1 FROM counts WHERE regular_n0 + regular_n1 > 0
  UNION ALL SELECT 'commute', reg_no, commute_n0, commute_n1 FROM counts WHERE commute_n0 + commute_n1 > 0
  UNION ALL SELECT 'full', reg_no, full_n0, full_n1 FROM counts WHERE full_n0 + full_n1 > 0
  UNION ALL SELECT 'weekend', reg_no, weekend_n0, weekend_n1 FROM counts WHERE weekend_n0 + weekend_n1 > 0
)
