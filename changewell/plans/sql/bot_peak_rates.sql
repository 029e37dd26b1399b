-- uses: changes
WITH rates AS (
    SELECT
        user_name, wiki, timestamp_event,
        count(*) OVER (PARTITION BY user_name ORDER BY epoch_us(utc) RANGE 59999999 PRECEDING) AS rate
    FROM changes
    WHERE bot AND editor IS NOT NULL
)
SELECT
    user_name, count(*) AS events, count(DISTINCT wiki) AS wikis, max(rate) AS peak_rate,
    first(timestamp_event ORDER BY rate DESC, timestamp_event) AS peak_time
FROM rates
GROUP BY user_name
