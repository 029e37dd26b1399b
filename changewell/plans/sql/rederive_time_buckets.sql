-- uses: changes
SELECT utc_date AS event_date, wiki, utc_hour AS event_hour, timestamp_event, source_event_id FROM changes
