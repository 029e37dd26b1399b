-- uses: accepted, changes
WITH usual AS (
    SELECT wiki, utc_hour AS event_hour, count(*) / 14 AS level
    FROM changes
    WHERE human AND utc_date BETWEEN DATE '2024-02-26' AND DATE '2024-03-10'
    GROUP BY ALL
), firsts AS (
    SELECT * FROM accepted
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY wiki, timestamp_event, source_event_id)
), running AS (
    SELECT
        wiki, make_timestamptz(epoch_us(date_trunc('hour', utc))) AS hour_start, msg_offset,
        coalesce(level, 0) AS usual_events,
        row_number() OVER (PARTITION BY wiki, hour_start ORDER BY msg_offset) AS so_far
    FROM firsts LEFT JOIN usual USING (wiki, event_hour)
    WHERE NOT bot
)
SELECT wiki, hour_start, min(msg_offset) AS alert_offset, min(so_far) AS human_events, usual_events
FROM running
WHERE so_far >= 10 AND so_far > 3 * usual_events
GROUP BY ALL
