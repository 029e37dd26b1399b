SELECT row_number() OVER (ORDER BY event_hour, change_type) AS row_no, event_hour, change_type, total_events, bot_events
FROM stored_hourly_counts
WHERE event_date = DATE '2024-02-27' AND wiki = 'qumawiki'
