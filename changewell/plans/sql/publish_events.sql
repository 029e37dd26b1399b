-- uses: gated
SELECT capture_id AS msg_offset, frame_no, 0 AS msg_partition, payload AS message
FROM gated
WHERE drop_reason IS NULL
