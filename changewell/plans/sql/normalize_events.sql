-- uses: accepted
SELECT
    msg_offset, event_date, wiki, event_hour, timestamp_event, source_event_id,
    title, user_name, change_type, bot, server_name, comment, raw_json
FROM accepted
