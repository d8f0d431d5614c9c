-- include: facts_clean
, r AS (
  SELECT member_no, reg_no, app_cnt,
         row_number() OVER (PARTITION BY member_no ORDER BY app_cnt DESC, reg_no ASC) AS rn,
         sum(app_cnt) OVER (PARTITION BY member_no) AS total
  FROM ms WHERE member_no IS NOT NULL
)
SELECT member_no, reg_no AS main_reg_no, app_cnt AS main_app_cnt, CAST(total AS BIGINT) AS total_app_cnt,
       CAST(app_cnt AS DOUBLE) / NULLIF(total, 0) AS main_share
FROM r WHERE rn = 1
