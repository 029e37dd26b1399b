-- uses: accepted
-- The last delivery of each event of the topic.
SELECT
    msg_offset, event_date, wiki, event_hour, timestamp_event, source_event_id,
    title, user_name, change_type, bot, server_name, comment, raw_json
FROM accepted
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY wiki, timestamp_event, source_event_id)
