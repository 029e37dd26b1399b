-- uses: accepted
SELECT wiki, timestamp_event, source_event_id, max(msg_offset) AS msg_offset
FROM accepted
WHERE msg_offset > ALL (
    SELECT msg_offset FROM topic_messages WHERE received_at < TIMESTAMPTZ '2024-03-14 00:00:00+00'
)
GROUP BY ALL
