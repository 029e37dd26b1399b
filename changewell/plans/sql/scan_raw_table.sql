SELECT * FROM changes_raw
