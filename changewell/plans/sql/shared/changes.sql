-- The raw table with each event's UTC time, and with who made the change.
SELECT
    *,
    make_timestamp(epoch_us(timestamp_event)) AS utc,
    utc::DATE AS utc_date,
    hour(utc)::INTEGER AS utc_hour,
    epoch_us(date_trunc('second', utc)) // 1000000 AS epoch_second,
    bot IS NOT TRUE AS human,
    nullif(user_name, '') AS editor
FROM changes_raw
