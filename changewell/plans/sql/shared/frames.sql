-- Lines with the same number of empty lines before them belong to one frame.
WITH split AS (
    SELECT capture_id, regexp_split_to_array(body, '\r\n|\n|\r') AS all_lines FROM feed_captures
), lines AS (
    SELECT capture_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no FROM split
), fields AS (
    SELECT
        *,
        count_if(line = '') OVER (PARTITION BY capture_id ORDER BY line_no) AS block,
        regexp_replace(line, '^[^:]*: ?', '') AS value
    FROM lines
)
SELECT
    capture_id,
    (row_number() OVER (PARTITION BY capture_id ORDER BY block))::INTEGER AS frame_no,
    arg_max(value, line_no) FILTER (starts_with(line, 'id:')) AS frame_id,
    string_agg(value, chr(10) ORDER BY line_no) FILTER (starts_with(line, 'data:')) AS payload
FROM fields
GROUP BY capture_id, block
HAVING bool_or(starts_with(line, 'data:'))
