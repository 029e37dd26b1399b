-- uses: messages
SELECT
    count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY msg_offset) AS inserted_count,
    msg_offset,
    count(reject_reason) OVER (ORDER BY msg_offset) AS skipped_count
FROM messages
QUALIFY reject_reason IS NULL
    AND (inserted_count % 100 = 0 OR inserted_count = count(*) FILTER (reject_reason IS NULL) OVER ())
