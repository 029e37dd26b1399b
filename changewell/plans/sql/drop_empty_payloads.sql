-- uses: frames
SELECT capture_id, frame_no, payload FROM frames WHERE payload <> ''
