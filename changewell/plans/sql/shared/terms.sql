-- uses: changes
-- One row per use of a term. DuckDB lowers letter by letter, so a final sigma or dotted capital I would differ.
SELECT
    wiki, timestamp_event, source_event_id, human,
    unnest(regexp_extract_all(lower(comment), '[\p{L}\p{M}]{3,}')) AS term
FROM changes
