-- uses: terms
SELECT
    wiki, term, (row_number() OVER (PARTITION BY wiki ORDER BY count(*) DESC, term))::INTEGER AS term_rank,
    count(*) AS occurrences, count(DISTINCT (timestamp_event, source_event_id)) AS comments
FROM terms
WHERE human
GROUP BY wiki, term
QUALIFY term_rank <= 20
