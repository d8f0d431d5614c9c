-- include: facts_clean scored_rows station_counts segment_shares sales_cte profile_rows report_stations
SELECT gungu_cd, count(*) AS n_stations, avg(regular_rto) AS mean_regular_rto,
       avg(commute_rto) AS mean_commute_rto, avg(full_rto) AS mean_full_rto,
       avg(week_end_rto) AS mean_week_end_rto, CAST(sum(app_amt) AS BIGINT) AS app_amt
FROM rs GROUP BY gungu_cd
