-- uses: details
WITH checked AS (
    SELECT
        *,
        coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        [
            CASE WHEN json_type(doc, path) = 'VARCHAR' THEN json_extract_string(doc, path) END
            FOR path IN ['$.title', '$.user', '$.type', '$.server_name', '$.comment']
        ] AS texts,
        coalesce((doc -> '$.bot')::VARCHAR, 'null')
            NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') AS flag
    FROM details
)
SELECT
    utc_date AS event_date, wiki, utc_hour AS event_hour, timestamp_event, source_event_id,
    if(readable, texts[1], title) AS title,
    if(readable, texts[2], user_name) AS user_name,
    if(readable, texts[3], change_type) AS change_type,
    if(readable, flag, bot) AS bot,
    if(readable, texts[4], server_name) AS server_name,
    if(readable, texts[5], comment) AS comment,
    raw_json
FROM checked
