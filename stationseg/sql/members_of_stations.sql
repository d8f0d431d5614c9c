-- Each station's distinct members.
used AS (SELECT DISTINCT reg_no, member_no FROM member_station WHERE member_no IS NOT NULL)
