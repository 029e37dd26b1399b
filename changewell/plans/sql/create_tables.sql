WITH described AS (
    SELECT
        'changes_raw' AS table_name, column_name, column_type,
        ['event_date', 'wiki', 'event_hour', 'timestamp_event', 'source_event_id'] AS table_key,
        (SELECT count(*) FROM changes_raw) AS table_rows
    FROM (DESCRIBE changes_raw)
    UNION ALL
    SELECT 'changes_legacy', column_name, column_type, ['id'], (SELECT count(*) FROM changes_legacy)
    FROM (DESCRIBE changes_legacy)
    UNION ALL
    SELECT
        'stored_hourly_counts', column_name, column_type,
        ['event_date', 'wiki', 'event_hour', 'change_type'],
        (SELECT count(*) FROM stored_hourly_counts)
    FROM (DESCRIBE stored_hourly_counts)
)
SELECT
    table_name,
    column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(column_type)
    END AS data_type,
    list_position(table_key, column_name) AS key_position,
    table_rows
FROM described
