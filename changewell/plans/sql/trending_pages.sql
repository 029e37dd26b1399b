-- uses: changes
WITH days AS (
    SELECT utc_date, wiki, title, count(*) AS edits
    FROM changes
    WHERE change_type IN ('edit', 'new') AND title IS NOT NULL AND human
    GROUP BY ALL
), scored AS (
    SELECT d.*, coalesce(sum(p.edits), 0)::BIGINT AS prior_edits, 7 * d.edits / (7 + prior_edits) AS trend_score
    FROM days AS d LEFT JOIN days AS p
        ON p.wiki = d.wiki AND p.title = d.title AND d.utc_date - p.utc_date BETWEEN 1 AND 7
    WHERE d.edits >= 3
    GROUP BY d.utc_date, d.wiki, d.title, d.edits
)
SELECT
    utc_date AS event_date, wiki, title,
    (row_number() OVER (PARTITION BY utc_date ORDER BY trend_score DESC, wiki, title))::INTEGER AS trend_rank,
    edits, prior_edits, trend_score
FROM scored
QUALIFY trend_rank <= 20
