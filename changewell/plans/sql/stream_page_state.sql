-- uses: accepted
SELECT
    wiki, title,
    min(timestamp_event) OVER (PARTITION BY wiki, title) AS first_seen,
    timestamp_event AS last_seen,
    try_cast(regexp_extract(doc -> '$.revision.new', '^-?\d+$') AS BIGINT) AS last_revision,
    try_cast(regexp_extract(doc -> '$.new_len', '^-?\d+$') AS BIGINT) AS last_len
FROM accepted
WHERE change_type IN ('edit', 'new') AND title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY wiki, title ORDER BY timestamp_event DESC, msg_offset DESC) = 1
