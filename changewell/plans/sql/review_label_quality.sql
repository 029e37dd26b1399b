WITH edits AS (
    SELECT
        wiki, timestamp_event, source_event_id,
        count(DISTINCT is_vandalism) AS verdicts, count(changes_raw.wiki) > 0 AS is_stored
    FROM edit_reviews LEFT JOIN changes_raw USING (wiki, timestamp_event, source_event_id)
    WHERE wiki IS NOT NULL AND timestamp_event IS NOT NULL AND source_event_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    wiki,
    count(*) AS reviewed_edits,
    count(*) FILTER (NOT is_stored) AS not_stored,
    count(*) FILTER (verdicts = 0) AS undecided,
    count(*) FILTER (verdicts = 2) AS disputed
FROM edits
GROUP BY wiki
