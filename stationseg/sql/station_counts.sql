-- Per-station class counts on all four axes (regular: distinct members).
counts AS (
  SELECT reg_no,
         count(DISTINCT member_no) FILTER (WHERE flag_regular = 0) AS regular_n0,
         count(DISTINCT member_no) FILTER (WHERE flag_regular = 1) AS regular_n1,
         count(*) FILTER (WHERE flag_commute = 0) AS commute_n0,
         count(*) FILTER (WHERE flag_commute = 1) AS commute_n1,
         count(*) FILTER (WHERE flag_full = 0) AS full_n0,
         count(*) FILTER (WHERE flag_full = 1) AS full_n1,
         count(*) FILTER (WHERE flag_weekend = 0) AS weekend_n0,
         count(*) FILTER (WHERE flag_weekend = 1) AS weekend_n1
  FROM flags GROUP BY reg_no
)
