-- include: facts_clean
SELECT DISTINCT * FROM member_station
