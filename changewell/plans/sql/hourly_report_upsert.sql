-- uses: fresh_report
SELECT * FROM fresh_report
UNION ALL BY NAME
SELECT * FROM stored_hourly_counts ANTI JOIN fresh_report USING (event_date, wiki, event_hour, change_type)
