-- uses: gated
WITH outcomes AS (
    SELECT
        CASE
            WHEN coalesce(drop_reason, reject_reason) IS NOT NULL THEN coalesce(drop_reason, reject_reason)
            WHEN row_number() OVER deliveries > 1 THEN 'overwritten'
            WHEN change_type IS NULL THEN 'untyped'
            ELSE 'reported'
        END AS outcome
    FROM gated
    WINDOW deliveries AS (
        PARTITION BY drop_reason, reject_reason, wiki, timestamp_event, source_event_id
        ORDER BY capture_id DESC, frame_no DESC
    )
)
SELECT outcome, count(*) AS frames FROM outcomes GROUP BY outcome
