-- uses: gated
WITH stored AS (
    SELECT * FROM gated
    WHERE drop_reason IS NULL AND reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY wiki, timestamp_event, source_event_id ORDER BY capture_id DESC, frame_no DESC
    ) = 1
)
SELECT event_date, wiki, event_hour, change_type, count(*) AS total_events, count(*) FILTER (bot) AS bot_events
FROM stored
WHERE change_type IS NOT NULL
GROUP BY ALL
