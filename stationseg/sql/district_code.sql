-- include: nothing
SELECT dbr_reg_no, h_code, substr(h_code, 1, 5) AS gungu_cd FROM station_master
