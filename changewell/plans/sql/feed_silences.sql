SELECT
    lag(timestamp_event) OVER (ORDER BY timestamp_event) AS last_before,
    timestamp_event AS first_after,
    (epoch_us(first_after) - epoch_us(last_before)) // 1000000 AS silent_seconds
FROM changes_raw
QUALIFY epoch_us(first_after) - epoch_us(last_before) > 600000000
