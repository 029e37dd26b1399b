-- uses: changes
SELECT
    utc_date AS event_date,
    wiki,
    CASE
        WHEN bot THEN 'bot'
        WHEN editor IS NULL THEN 'unknown'
        WHEN regexp_full_match(editor, '[0-9]{1,3}(\.[0-9]{1,3}){3}') THEN 'unregistered'
        WHEN regexp_full_match(editor, '[0-9a-fA-F:]*') AND editor LIKE '%:%:%' THEN 'unregistered'
        ELSE 'registered'
    END AS editor_kind,
    count(*) AS events,
    count(DISTINCT editor) AS accounts,
    events / sum(events) OVER (PARTITION BY utc_date, wiki) AS share
FROM changes
GROUP BY utc_date, wiki, editor_kind
