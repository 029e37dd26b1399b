-- uses: merged
SELECT
    make_timestamp(epoch_us(timestamp_event))::DATE AS event_date,
    wiki,
    hour(make_timestamp(epoch_us(timestamp_event)))::INTEGER AS event_hour,
    change_type,
    count(*) AS total_events,
    count(*) FILTER (bot) AS bot_events
FROM merged
WHERE change_type IS NOT NULL
GROUP BY ALL
