SELECT event_date, wiki, event_hour, timestamp_event, source_event_id, title
FROM changes_raw
ORDER BY event_date, wiki, event_hour, timestamp_event, source_event_id
LIMIT 10
