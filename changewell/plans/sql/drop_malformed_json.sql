-- uses: frames as payloads, parsed
SELECT capture_id, frame_no, payload FROM parsed WHERE doc IS NOT NULL
