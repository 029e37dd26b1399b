-- uses: changes
WITH sites AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(server_name, '[^.]+(\.[^.]+){2,}') THEN split(lower(server_name), '.') END AS pieces
    FROM changes
)
SELECT
    pieces[2] AS site_family,
    pieces[1] AS site_language,
    count(*) AS events,
    count(DISTINCT editor) FILTER (human) AS human_editors,
    events / sum(events) OVER (PARTITION BY site_family) AS family_share
FROM sites
GROUP BY 1, 2
