-- Adds doc to "payloads": the payload with sorted keys, of which the last repeat wins, or null unless it
-- is strict JSON. DuckDB also accepts NaN, Infinity and trailing commas, so those are looked for.
SELECT
    *,
    CASE
        WHEN json_valid(payload)
            AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN coalesce(json_normalize(payload::JSON::VARIANT::JSON), 'null')::JSON
    END AS doc
FROM payloads
