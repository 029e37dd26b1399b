-- uses: ingested
-- The raw table once the topic has been upserted into it.
SELECT * EXCLUDE (msg_offset) FROM ingested
UNION ALL BY NAME
SELECT * FROM changes_raw ANTI JOIN ingested USING (wiki, timestamp_event, source_event_id)
