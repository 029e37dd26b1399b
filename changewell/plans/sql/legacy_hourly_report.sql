-- uses: legacy
SELECT event_date, wiki, event_hour, change_type, count(*) AS total_events, count(*) FILTER (bot) AS bot_events
FROM legacy
WHERE timestamp_event IS NOT NULL AND wiki IS NOT NULL AND change_type IS NOT NULL
GROUP BY ALL
