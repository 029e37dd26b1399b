-- uses: accepted
SELECT
    wiki, timestamp_event, source_event_id,
    count(*) AS deliveries, count(DISTINCT raw_json) AS versions,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM accepted
GROUP BY ALL
HAVING count(*) >= 2
