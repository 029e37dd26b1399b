-- uses: ingested
SELECT event_date, wiki, event_hour, change_type, count(*) AS total_events, count(*) FILTER (bot) AS bot_events
FROM ingested
WHERE change_type IS NOT NULL
GROUP BY ALL
