-- uses: details
SELECT
    wiki, change_id, count(DISTINCT source_event_id) AS event_ids,
    count(*) AS stored_rows, min(timestamp_event) AS first_time
FROM details
WHERE change_id IS NOT NULL
GROUP BY ALL
HAVING event_ids >= 2
