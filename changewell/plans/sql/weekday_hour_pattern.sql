-- uses: changes
SELECT
    wiki, isodow(utc)::INTEGER AS weekday, utc_hour AS event_hour,
    count(*) FILTER (human) AS human_events,
    count(*) FILTER (bot) AS bot_events,
    human_events / nullif(sum(human_events) OVER (PARTITION BY wiki), 0) AS human_share
FROM changes
GROUP BY 1, 2, 3
