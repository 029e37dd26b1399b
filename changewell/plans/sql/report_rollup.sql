-- uses: changes
SELECT
    utc_date AS event_date, wiki, change_type,
    count(*) AS total_events, count(*) FILTER (bot) AS bot_events, bot_events / total_events AS bot_share
FROM changes
WHERE change_type IS NOT NULL
GROUP BY CUBE (utc_date, wiki, change_type)
HAVING count(*) > 0
