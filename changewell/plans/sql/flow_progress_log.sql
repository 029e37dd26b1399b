-- uses: gated
SELECT
    stage,
    row_number() OVER (PARTITION BY stage ORDER BY capture_id, frame_no) AS event_count,
    capture_id,
    frame_no,
    CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN title END AS last_title,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN change_type END AS last_type
FROM (
    SELECT 'relay' AS stage, * FROM gated WHERE drop_reason IS NULL
    UNION ALL
    SELECT 'ingest', * FROM gated WHERE drop_reason IS NULL AND reject_reason IS NULL
)
QUALIFY event_count % 100 = 0 OR event_count = count(*) OVER (PARTITION BY stage)
