-- include: facts_clean
, flags AS (
  SELECT reg_no IS NULL OR NOT regexp_full_match(reg_no, '[0-9]{10}') AS bad_reg_no,
         member_no IS NULL AS null_member_no,
         coalesce(isnan(avg_app_amt) OR isnan(avg_oil_amt) OR isnan(avg_oil_prc) OR isnan(gungu_avg_prc)
                  OR isnan(oil_amt) OR isnan(oil_prc_diff), false) AS nan_value,
         app_amt IS NULL OR app_cnt IS NULL OR all_day IS NULL OR weekday IS NULL OR weekend IS NULL
           OR avg_app_amt IS NULL OR avg_oil_amt IS NULL OR avg_oil_prc IS NULL OR commute IS NULL
           OR gungu_avg_prc IS NULL OR max_reg_use_cnt IS NULL OR oil_amt IS NULL OR oil_prc_diff IS NULL
           OR use_reg_cnt IS NULL AS null_measure,
         all_day = 0 AS zero_all_day,
         weekday + weekend = 0 AS zero_day_total
  FROM member_station
)
SELECT 'bad_reg_no' AS check_name, count(*) FILTER (WHERE bad_reg_no) AS n_rows FROM flags
UNION ALL SELECT 'null_member_no', count(*) FILTER (WHERE null_member_no) FROM flags
UNION ALL SELECT 'nan_value', count(*) FILTER (WHERE nan_value) FROM flags
UNION ALL SELECT 'null_measure', count(*) FILTER (WHERE null_measure) FROM flags
UNION ALL SELECT 'zero_all_day', count(*) FILTER (WHERE zero_all_day) FROM flags
UNION ALL SELECT 'zero_day_total', count(*) FILTER (WHERE zero_day_total) FROM flags
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS c FROM member_station GROUP BY reg_no, app_amt, app_cnt, all_day, member_no, weekday, weekend, avg_app_amt, avg_oil_amt, avg_oil_prc, commute, gungu_avg_prc, max_reg_use_cnt, oil_amt, oil_prc_diff, use_reg_cnt)
UNION ALL SELECT 'repeated_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS c FROM member_station WHERE member_no IS NOT NULL GROUP BY reg_no, member_no)
