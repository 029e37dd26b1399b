-- uses: details
SELECT
    utc_date AS event_date, title, count(DISTINCT wiki) AS wikis, count(*) AS edits,
    min(timestamp_event) AS first_time, first(wiki ORDER BY timestamp_event, wiki) AS first_wiki
FROM details
WHERE change_type IN ('edit', 'new') AND title IS NOT NULL AND human AND namespace = 0
GROUP BY ALL
HAVING wikis >= 3
