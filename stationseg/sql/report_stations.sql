-- Distinct (reg_no, gungu_cd) rows of the report.
rs AS (SELECT DISTINCT * FROM profile)
