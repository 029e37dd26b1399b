-- uses: gated
SELECT
    capture_id,
    frame_no,
    CASE WHEN json_type(doc, '$.wiki') = 'VARCHAR' THEN wiki END AS wiki,
    CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN title END AS title,
    payload AS message
FROM gated
WHERE drop_reason IS NULL
