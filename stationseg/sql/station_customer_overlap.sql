-- include: members_of_stations
SELECT a.reg_no, b.reg_no AS other_reg_no, count(*) AS n_shared, any_value(s.n_members) AS n_members,
       count(*) / any_value(s.n_members) AS shared_rto
FROM used a JOIN used b ON a.member_no = b.member_no AND a.reg_no <> b.reg_no
JOIN (SELECT reg_no, count(*) AS n_members FROM used GROUP BY reg_no) s ON s.reg_no = a.reg_no
GROUP BY a.reg_no, b.reg_no
