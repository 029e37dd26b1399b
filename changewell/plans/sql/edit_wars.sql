-- uses: details
WITH edits AS (
    SELECT
        wiki, title, timestamp_event, user_name,
        row_number() OVER history AS edit_no,
        lag(user_name) OVER history <> user_name
            AND lag(old_len <> new_len) OVER history
            AND lag(old_len) OVER history = new_len AS is_reversal
    FROM details
    WHERE change_type = 'edit' AND title IS NOT NULL
    WINDOW history AS (PARTITION BY wiki, title ORDER BY timestamp_event, source_event_id)
), runs AS (
    SELECT *, edit_no - row_number() OVER (PARTITION BY wiki, title ORDER BY edit_no) AS run
    FROM edits
    WHERE is_reversal
)
SELECT
    wiki, title, (row_number() OVER (PARTITION BY wiki, title ORDER BY run))::INTEGER AS war_no,
    min(timestamp_event) AS started_at, max(timestamp_event) AS ended_at,
    count(*) AS reversals, count(DISTINCT user_name) AS editors
FROM runs
GROUP BY wiki, title, run
HAVING count(*) >= 3
