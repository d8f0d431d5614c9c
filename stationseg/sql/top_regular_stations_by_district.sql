-- include: facts_clean scored_rows station_counts segment_shares sales_cte profile_rows report_stations
, r AS (
  SELECT gungu_cd, reg_no, regular_rto, app_amt,
         row_number() OVER (PARTITION BY gungu_cd ORDER BY regular_rto DESC, app_amt DESC, reg_no ASC) AS rank
  FROM rs WHERE gungu_cd IS NOT NULL
)
SELECT gungu_cd, CAST(rank AS INTEGER) AS rank, reg_no, regular_rto, app_amt FROM r WHERE rank <= 3
