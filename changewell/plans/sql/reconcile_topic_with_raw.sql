-- uses: ingested
SELECT * FROM (
    SELECT
        wiki, timestamp_event, source_event_id, msg_offset,
        if(stored.event_date IS NULL, 'missing', 'differs') AS status,
        CASE WHEN stored.event_date IS NOT NULL THEN concat_ws(
            ',',
            CASE WHEN sent.title IS DISTINCT FROM stored.title THEN 'title' END,
            CASE WHEN sent.user_name IS DISTINCT FROM stored.user_name THEN 'user_name' END,
            CASE WHEN sent.change_type IS DISTINCT FROM stored.change_type THEN 'change_type' END,
            CASE WHEN sent.bot IS DISTINCT FROM stored.bot THEN 'bot' END,
            CASE WHEN sent.server_name IS DISTINCT FROM stored.server_name THEN 'server_name' END,
            CASE WHEN sent.comment IS DISTINCT FROM stored.comment THEN 'comment' END
        ) END AS differing_columns
    FROM ingested AS sent LEFT JOIN changes_raw AS stored USING (wiki, timestamp_event, source_event_id)
)
WHERE differing_columns IS DISTINCT FROM ''
