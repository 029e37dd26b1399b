-- uses: details
SELECT
    wiki, timestamp_event, source_event_id,
    CASE WHEN json_type(doc, '/$schema') = 'VARCHAR' THEN doc ->> '/$schema' END AS schema_id,
    CASE WHEN json_type(doc, '$.meta.uri') = 'VARCHAR' THEN doc ->> '$.meta.uri' END AS uri,
    CASE WHEN json_type(doc, '$.meta.domain') = 'VARCHAR' THEN doc ->> '$.meta.domain' END AS domain,
    CASE WHEN json_type(doc, '$.parsedcomment') = 'VARCHAR' THEN doc ->> '$.parsedcomment' END AS parsed_comment,
    change_id, namespace, old_len, new_len, old_revision, new_revision,
    CASE
        WHEN regexp_full_match(doc ->> '$.meta.dt', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')
            AND (doc ->> '$.meta.dt') >= '0001'
        THEN try_cast(doc ->> '$.meta.dt' AS TIMESTAMPTZ)
    END AS emitted_at
FROM details
