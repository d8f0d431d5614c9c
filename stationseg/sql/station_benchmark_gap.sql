-- include: facts_clean scored_rows station_counts segment_shares sales_cte profile_rows
, g AS (
  SELECT reg_no, gungu_cd, regular_rto - regular_std_rto AS gap_regular, commute_rto - commute_std_rto AS gap_commute,
         full_rto - full_std_rto AS gap_full, week_end_rto - weekend_std_rto AS gap_weekend
  FROM profile
)
SELECT *, CAST((gap_regular > 0)::INT + (gap_commute > 0)::INT + (gap_full > 0)::INT + (gap_weekend > 0)::INT AS INTEGER) AS n_above
FROM g
