SELECT contestid, contest_start, start_date, end_date, year, month, week FROM listed
