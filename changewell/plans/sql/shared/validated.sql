-- uses: parsed
-- Adds to "payloads" the reason to reject each one, and the raw table's columns.
WITH fields AS (
    SELECT
        *,
        ['null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'] AS falsy,
        CASE
            WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN trunc((doc ->> '$.timestamp')::DOUBLE)
            WHEN json_type(doc, '$.timestamp') = 'BOOLEAN' THEN (doc ->> '$.timestamp')::BOOLEAN::INTEGER
            WHEN regexp_full_match(doc ->> '$.timestamp', ' *[+-]?[0-9]+ *') THEN (doc ->> '$.timestamp')::DOUBLE
        END AS seconds
    FROM parsed
)
SELECT
    * EXCLUDE (falsy, seconds),
    CASE WHEN seconds BETWEEN -62135596800 AND 253402300799 THEN seconds::BIGINT END AS epoch_second,
    make_timestamptz(epoch_second * 1000000) AS timestamp_event,
    make_timestamp(epoch_second * 1000000) AS utc,
    utc::DATE AS event_date,
    hour(utc)::INTEGER AS event_hour,
    doc::VARCHAR AS raw_json,
    if(coalesce((doc -> '$.meta.id')::VARCHAR, 'null') IN falsy, sha1(raw_json), doc ->> '$.meta.id')
        AS source_event_id,
    doc ->> '$.wiki' AS wiki,
    doc ->> '$.title' AS title,
    doc ->> '$.user' AS user_name,
    doc ->> '$.type' AS change_type,
    coalesce((doc -> '$.bot')::VARCHAR, 'null') NOT IN falsy AS bot,
    doc ->> '$.server_name' AS server_name,
    doc ->> '$.comment' AS comment,
    CASE
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN epoch_second IS NULL THEN 'invalid_timestamp'
        WHEN coalesce((doc -> '$.wiki')::VARCHAR, 'null') IN falsy THEN 'missing_wiki'
        WHEN json_type(doc, '$.meta') <> 'OBJECT' AND (doc -> '$.meta')::VARCHAR NOT IN falsy THEN 'invalid_field'
        WHEN NOT list_has_all(
            ['VARCHAR', 'NULL'], json_type(doc, ['$.wiki', '$.title', '$.user', '$.type', '$.server_name', '$.comment'])
        ) THEN 'invalid_field'
    END AS reject_reason
FROM fields
