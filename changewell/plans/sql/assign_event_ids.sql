-- uses: accepted
SELECT msg_offset, source_event_id FROM accepted
