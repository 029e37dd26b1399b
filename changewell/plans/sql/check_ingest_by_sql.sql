-- uses: merged
SELECT
    event_date, wiki,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    count(*) FILTER (is_after AND bot) AS bot_rows,
    count(title) FILTER (is_after) AS titled_rows,
    max(timestamp_event) FILTER (is_after) AS newest_event
FROM (SELECT *, false AS is_after FROM changes_raw UNION ALL BY NAME SELECT *, true AS is_after FROM merged)
GROUP BY ALL
