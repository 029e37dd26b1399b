-- uses: changes
WITH grid AS (
    SELECT utc_date + to_minutes(unnest(range(1440))) AS utc_minute FROM (SELECT DISTINCT utc_date FROM changes)
)
SELECT
    make_timestamptz(epoch_us(utc_minute)) AS minute_start,
    count(utc) AS total_events,
    count(*) FILTER (bot) AS bot_events,
    sum(total_events) OVER (ORDER BY utc_minute RANGE INTERVAL 59 MINUTES PRECEDING) / 60 AS hour_mean
FROM grid LEFT JOIN changes ON date_trunc('minute', utc) = utc_minute
GROUP BY utc_minute
