-- include: nothing
SELECT 'padded_reg_no' AS check_name, count(*) FILTER (WHERE regexp_matches(dbr_reg_no, '^\s|\s$')) AS n_rows FROM station_master
UNION ALL SELECT 'bad_reg_no', count(*) FILTER (WHERE dbr_reg_no IS NULL OR NOT regexp_full_match(dbr_reg_no, '[0-9]{10}')) FROM station_master
UNION ALL SELECT 'bad_h_code', count(*) FILTER (WHERE h_code IS NULL OR NOT regexp_full_match(h_code, '[0-9]{10}')) FROM station_master
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS c FROM station_master GROUP BY dbr_reg_no, h_code, retl_nm, brand_cd, upd_dttm)
UNION ALL SELECT 'repeated_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS c FROM station_master GROUP BY dbr_reg_no)
