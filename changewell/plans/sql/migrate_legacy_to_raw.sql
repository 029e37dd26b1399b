-- uses: legacy
WITH floored AS (
    SELECT
        event_date, wiki, event_hour,
        make_timestamptz(epoch_us(date_trunc('second', make_timestamp(epoch_us(timestamp_event))))) AS timestamp_event,
        id AS source_event_id, title, user_name, change_type, bot IS TRUE AS bot, server_name, comment,
        NULL::VARCHAR AS raw_json
    FROM legacy
    WHERE timestamp_event IS NOT NULL AND wiki <> ''
), candidates AS (
    SELECT * FROM floored
    QUALIFY source_event_id = min(source_event_id) OVER (
        PARTITION BY wiki, timestamp_event, title, user_name, change_type, comment
    )
)
SELECT * FROM candidates AS c
WHERE NOT EXISTS (
    SELECT * FROM changes_raw AS r
    WHERE r.wiki = c.wiki AND r.timestamp_event = c.timestamp_event AND (
        r.source_event_id = c.source_event_id
        OR [r.title, r.user_name, r.change_type, r.comment]
            IS NOT DISTINCT FROM [c.title, c.user_name, c.change_type, c.comment]
    )
)
