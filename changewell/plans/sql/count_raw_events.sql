SELECT count(*) AS raw_events FROM changes_raw
