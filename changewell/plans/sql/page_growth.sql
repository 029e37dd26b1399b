-- uses: details
WITH sized AS (
    SELECT *, new_size - if(change_type = 'new', 0, old_size) AS change
    FROM details
    WHERE change_type IN ('edit', 'new') AND title IS NOT NULL AND change IS NOT NULL
)
SELECT
    wiki, title, count(*) AS changes,
    coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS bytes_added,
    coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS bytes_removed,
    bytes_added - bytes_removed AS net_growth,
    last(new_size ORDER BY timestamp_event, source_event_id) AS last_len
FROM sized
GROUP BY wiki, title
