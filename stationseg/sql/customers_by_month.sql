-- Distinct repeat customers of each station, last month (b) and this month (a).
b AS (
  SELECT DISTINCT reg_no, member_no FROM member_station_prev
  WHERE member_no IS NOT NULL AND app_cnt >= 6 AND avg_oil_amt BETWEEN 8 AND 80
),
a AS (
  SELECT DISTINCT reg_no, member_no FROM member_station
  WHERE member_no IS NOT NULL AND app_cnt >= 6 AND avg_oil_amt BETWEEN 8 AND 80
),
won AS (SELECT * FROM a EXCEPT SELECT * FROM b),
lost AS (SELECT * FROM b EXCEPT SELECT * FROM a),
kept AS (SELECT * FROM a INTERSECT SELECT * FROM b)
