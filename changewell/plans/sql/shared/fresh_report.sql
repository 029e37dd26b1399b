-- uses: changes
SELECT
    utc_date AS event_date, wiki, utc_hour AS event_hour, change_type,
    count(*) AS total_events, count(*) FILTER (bot) AS bot_events
FROM changes
WHERE change_type IS NOT NULL
GROUP BY ALL
