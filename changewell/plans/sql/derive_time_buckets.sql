-- uses: accepted
SELECT msg_offset, timestamp_event, event_date, event_hour FROM accepted
