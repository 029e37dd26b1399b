-- uses: stored_payloads as payloads, parsed
-- The raw table with the integers of its JSON. old_size and new_size are the lengths that are plausible.
SELECT
    *,
    try_cast(regexp_extract(doc -> '$.id', '^-?\d+$') AS BIGINT) AS change_id,
    try_cast(regexp_extract(doc -> '$.namespace', '^-?\d+$') AS BIGINT) AS namespace,
    try_cast(regexp_extract(doc -> '$.old_len', '^-?\d+$') AS BIGINT) AS old_len,
    try_cast(regexp_extract(doc -> '$.new_len', '^-?\d+$') AS BIGINT) AS new_len,
    try_cast(regexp_extract(doc -> '$.revision.old', '^-?\d+$') AS BIGINT) AS old_revision,
    try_cast(regexp_extract(doc -> '$.revision.new', '^-?\d+$') AS BIGINT) AS new_revision,
    try_cast(regexp_extract(doc -> '$.meta.partition', '^-?\d+$') AS BIGINT) AS upstream_partition,
    try_cast(regexp_extract(doc -> '$.meta.offset', '^-?\d+$') AS BIGINT) AS upstream_offset,
    CASE WHEN old_len BETWEEN 0 AND 2147483647 THEN old_len END AS old_size,
    CASE WHEN new_len BETWEEN 0 AND 2147483647 THEN new_len END AS new_size
FROM parsed
