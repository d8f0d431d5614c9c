-- include: facts_clean scored_rows station_counts segment_shares
SELECT reg_no, regular_rto, commute_rto, full_rto, week_end_rto FROM shares
