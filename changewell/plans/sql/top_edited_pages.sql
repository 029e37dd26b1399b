-- uses: changes
WITH pages AS (
    SELECT wiki, title, count(*) AS edits, count(DISTINCT editor) AS editors
    FROM changes
    WHERE change_type = 'edit' AND title IS NOT NULL AND human
    GROUP BY ALL
)
SELECT
    wiki, title,
    (row_number() OVER (PARTITION BY wiki ORDER BY edits DESC, editors DESC, title))::INTEGER AS page_rank,
    edits, editors
FROM pages
QUALIFY page_rank <= 10
