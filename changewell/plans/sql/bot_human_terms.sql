-- uses: terms
WITH counts AS (
    SELECT term, count(*) FILTER (NOT human) AS bot_comments, count(*) FILTER (human) AS human_comments
    FROM (SELECT DISTINCT * FROM terms)
    GROUP BY term
    HAVING count(*) >= 5
)
SELECT
    *,
    ((bot_comments + 1) / (SELECT count(comment) + 2 FROM changes WHERE NOT human))
        / ((human_comments + 1) / (SELECT count(comment) + 2 FROM changes WHERE human)) AS bot_ratio
FROM counts
