-- uses: gated
SELECT capture_id, frame_no, payload FROM gated WHERE drop_reason IS NULL
