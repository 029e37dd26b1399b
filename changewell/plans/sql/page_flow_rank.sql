-- uses: changes
WITH RECURSIVE visits AS (
    SELECT
        [wiki, title] AS page,
        lag([wiki, title]) OVER (PARTITION BY editor ORDER BY timestamp_event, wiki, source_event_id) AS previous
    FROM changes
    WHERE change_type IN ('edit', 'new') AND title IS NOT NULL AND human AND editor IS NOT NULL
), links AS (
    SELECT previous, page, count(*) / sum(count(*)) OVER (PARTITION BY previous) AS part
    FROM visits
    WHERE previous IS NOT NULL AND previous <> page
    GROUP BY previous, page
), scores AS (
    SELECT 0 AS iteration, page, 1 / count(*) OVER () AS score FROM visits GROUP BY page
    UNION ALL
    SELECT
        iteration + 1,
        page,
        0.15 / count(*) OVER () + 0.85 * (coalesce(received, 0) + avg(if(previous IS NULL, score, 0)) OVER ())
    FROM scores
    LEFT JOIN (
        SELECT links.page, sum(score * part) AS received
        FROM links JOIN scores ON scores.page = links.previous
        GROUP BY ALL
    ) USING (page)
    LEFT JOIN (SELECT DISTINCT previous FROM links) ON previous = page
    WHERE iteration < 20
)
SELECT page[1] AS wiki, page[2] AS title, score FROM scores WHERE iteration = 20
