-- The legacy table with the raw table's type column, and the UTC date and hour.
SELECT
    * RENAME (type AS change_type),
    make_timestamp(epoch_us(timestamp_event))::DATE AS event_date,
    hour(make_timestamp(epoch_us(timestamp_event)))::INTEGER AS event_hour
FROM changes_legacy
