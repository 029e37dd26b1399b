-- uses: ingested
SELECT * EXCLUDE (msg_offset) FROM ingested
