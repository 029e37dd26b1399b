-- uses: details
WITH RECURSIVE members AS (
    SELECT wiki, timestamp_event, source_event_id, NULL::VARCHAR AS field_path, doc AS member FROM details
    UNION ALL
    SELECT wiki, timestamp_event, source_event_id, concat_ws('.', field_path, child.key), coalesce(child.value, 'null')
    FROM members, json_each(member) AS child
    WHERE json_type(member) = 'OBJECT'
)
SELECT
    field_path,
    CASE
        WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(member) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(member))
    END AS json_type,
    count(DISTINCT (wiki, timestamp_event, source_event_id)) AS events,
    min(timestamp_event) AS first_seen,
    max(timestamp_event) AS last_seen
FROM members
WHERE field_path IS NOT NULL
GROUP BY ALL
