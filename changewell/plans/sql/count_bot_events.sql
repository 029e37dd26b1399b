-- uses: fresh_report
SELECT * EXCLUDE (total_events) FROM fresh_report
