-- uses: frames as payloads, validated
-- The frames with the gate's reason to drop each one.
SELECT
    *,
    CASE
        WHEN payload = '' THEN 'empty_payload'
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.meta') <> 'OBJECT' THEN 'bad_meta'
        WHEN (doc ->> '$.meta.domain') = 'canary' THEN 'canary'
    END AS drop_reason
FROM validated
