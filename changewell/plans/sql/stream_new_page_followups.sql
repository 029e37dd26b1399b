SELECT
    wiki, title,
    c.timestamp_event AS created_at, c.source_event_id AS creation_id,
    e.timestamp_event AS edited_at, e.source_event_id AS edit_id
FROM changes_raw AS c JOIN changes_raw AS e USING (wiki, title)
WHERE c.change_type = 'new' AND e.change_type = 'edit' AND c.user_name <> e.user_name
    AND epoch_us(e.timestamp_event) - epoch_us(c.timestamp_event) BETWEEN 0 AND 86400000000
