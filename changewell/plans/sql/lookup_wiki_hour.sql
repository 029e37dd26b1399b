SELECT
    row_number() OVER (ORDER BY timestamp_event DESC, source_event_id) AS row_no,
    timestamp_event, source_event_id, title, user_name, change_type, bot, comment
FROM changes_raw
WHERE event_date = DATE '2024-03-09' AND wiki = 'qumawiki' AND event_hour = 22
