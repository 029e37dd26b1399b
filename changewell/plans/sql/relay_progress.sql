-- uses: gated
SELECT
    row_number() OVER (ORDER BY capture_id, frame_no) AS sent_count,
    capture_id,
    frame_no,
    CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN title END AS last_title,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN change_type END AS last_type
FROM gated
WHERE drop_reason IS NULL
QUALIFY sent_count % 100 = 0 OR sent_count = count(*) OVER ()
