-- uses: fresh_report
SELECT * FROM fresh_report ORDER BY event_date, wiki, event_hour, change_type
