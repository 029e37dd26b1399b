-- uses: messages
SELECT msg_offset, timestamp_event FROM messages
