-- uses: details
WITH RECURSIVE numbered AS (
    SELECT
        wiki, timestamp_event, source_event_id, title, doc ->> '$.log_params.target' AS target,
        row_number() OVER (ORDER BY wiki, timestamp_event, source_event_id) AS move_no
    FROM details
    WHERE change_type = 'log' AND title IS NOT NULL
        AND (doc ->> '$.log_type') = 'move' AND json_type(doc, '$.log_params.target') = 'VARCHAR'
), successors AS (
    SELECT m.move_no, min(s.move_no) AS next_no
    FROM numbered AS m JOIN numbered AS s ON s.wiki = m.wiki AND s.title = m.target AND s.move_no > m.move_no
    GROUP BY ALL
), walks AS (
    SELECT move_no AS first_no, move_no FROM numbered
    UNION ALL
    SELECT first_no, next_no FROM walks JOIN successors USING (move_no)
)
SELECT
    m.wiki, m.timestamp_event, m.source_event_id, m.title,
    arg_max(s.target, s.move_no) AS final_title, count(*) AS moves
FROM walks JOIN numbered AS m ON m.move_no = walks.first_no JOIN numbered AS s ON s.move_no = walks.move_no
GROUP BY ALL
