-- uses: details
WITH checked AS (
    SELECT
        wiki, timestamp_event, source_event_id,
        coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        [
            CASE WHEN json_type(doc, path) = 'VARCHAR' THEN json_extract_string(doc, path) END
            FOR path IN ['$.wiki', '$.title', '$.user', '$.type', '$.server_name', '$.comment']
        ] AS texts,
        coalesce((doc -> '$.bot')::VARCHAR, 'null')
            NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') AS flag,
        [
            CASE WHEN event_date <> utc_date THEN 'event_date' END,
            CASE WHEN event_hour <> utc_hour THEN 'event_hour' END,
            CASE WHEN NOT readable THEN 'raw_json' END,
            CASE WHEN readable AND wiki IS DISTINCT FROM texts[1] THEN 'wiki' END,
            CASE WHEN readable AND title IS DISTINCT FROM texts[2] THEN 'title' END,
            CASE WHEN readable AND user_name IS DISTINCT FROM texts[3] THEN 'user_name' END,
            CASE WHEN readable AND change_type IS DISTINCT FROM texts[4] THEN 'change_type' END,
            CASE WHEN readable AND server_name IS DISTINCT FROM texts[5] THEN 'server_name' END,
            CASE WHEN readable AND comment IS DISTINCT FROM texts[6] THEN 'comment' END,
            CASE WHEN readable AND bot IS DISTINCT FROM flag THEN 'bot' END
        ] AS problems
    FROM details
)
SELECT * FROM (SELECT wiki, timestamp_event, source_event_id, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
