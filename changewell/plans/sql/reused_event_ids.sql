SELECT
    source_event_id, count(*) AS stored_rows, count(DISTINCT wiki) AS wikis,
    min(timestamp_event) AS first_time, max(timestamp_event) AS last_time
FROM changes_raw
GROUP BY ALL
HAVING count(*) >= 2
