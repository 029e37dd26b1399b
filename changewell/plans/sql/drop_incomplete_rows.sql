SELECT * RENAME (type AS change_type) FROM changes_legacy WHERE timestamp_event IS NOT NULL AND wiki IS NOT NULL
