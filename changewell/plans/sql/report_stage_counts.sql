-- uses: changes, legacy
SELECT
    'changes_raw' AS source_table,
    count(*) AS rows_read,
    count(*) FILTER (timestamp_event IS NOT NULL AND wiki IS NOT NULL) AS rows_cleaned,
    count(DISTINCT (utc_date, wiki, utc_hour, change_type))
        FILTER (timestamp_event IS NOT NULL AND wiki IS NOT NULL AND change_type IS NOT NULL) AS report_rows
FROM changes
UNION ALL
SELECT
    'changes_legacy',
    count(*),
    count(*) FILTER (timestamp_event IS NOT NULL AND wiki IS NOT NULL),
    count(DISTINCT (event_date, wiki, event_hour, change_type))
        FILTER (timestamp_event IS NOT NULL AND wiki IS NOT NULL AND change_type IS NOT NULL)
FROM legacy
