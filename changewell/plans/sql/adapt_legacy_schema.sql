SELECT * RENAME (type AS change_type) FROM changes_legacy
