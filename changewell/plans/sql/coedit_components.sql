-- uses: changes
WITH RECURSIVE worked_on AS (
    SELECT DISTINCT wiki, title, editor FROM changes
    WHERE change_type IN ('edit', 'new') AND title IS NOT NULL AND human AND editor IS NOT NULL
), links AS (
    SELECT DISTINCT wiki, a.title, b.title AS neighbour FROM worked_on AS a JOIN worked_on AS b USING (wiki, editor)
), reached AS (
    -- Only a title without a smaller neighbour can be the smallest of its component.
    SELECT wiki, title, title AS origin FROM links GROUP BY wiki, title HAVING title = min(neighbour)
    UNION
    SELECT wiki, neighbour, origin FROM reached JOIN links USING (wiki, title) WHERE origin < neighbour
)
SELECT
    wiki, title, min(origin) AS component_title,
    count(*) OVER (PARTITION BY wiki, component_title) AS component_pages
FROM reached
GROUP BY wiki, title
