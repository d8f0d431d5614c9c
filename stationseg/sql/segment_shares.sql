-- Stations scored on all four axes, with each axis's share.
shares AS (
  SELECT reg_no,
         CAST(regular_n1 AS DOUBLE) / (regular_n0 + regular_n1) AS regular_rto,
         CAST(commute_n1 AS DOUBLE) / (commute_n0 + commute_n1) AS commute_rto,
         CAST(full_n1 AS DOUBLE) / (full_n0 + full_n1) AS full_rto,
         CAST(weekend_n1 AS DOUBLE) / (weekend_n0 + weekend_n1) AS week_end_rto
  FROM counts
  WHERE regular_n0 + regular_n1 > 0 AND commute_n0 + commute_n1 > 0
    AND full_n0 + full_n1 > 0 AND weekend_n0 + weekend_n1 > 0
)
