-- uses: accepted
WITH forwarded AS (
    SELECT msg_offset, wiki, timestamp_event, source_event_id FROM accepted
    QUALIFY raw_json IS DISTINCT FROM lag(raw_json) OVER (
        PARTITION BY wiki, timestamp_event, source_event_id ORDER BY msg_offset
    )
)
SELECT
    *,
    (row_number() OVER (PARTITION BY wiki, timestamp_event, source_event_id ORDER BY msg_offset))::INTEGER AS version_no
FROM forwarded
