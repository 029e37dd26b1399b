-- uses: changes
WITH members AS (
    SELECT wiki, editor, count(*) OVER (PARTITION BY wiki) AS editors
    FROM changes
    WHERE human AND editor IS NOT NULL
    GROUP BY wiki, editor
)
SELECT
    a.wiki AS wiki_a, b.wiki AS wiki_b, count(*) AS shared_editors,
    shared_editors / (a.editors + b.editors - shared_editors) AS jaccard
FROM members AS a JOIN members AS b ON a.editor = b.editor AND a.wiki < b.wiki
GROUP BY a.wiki, b.wiki, a.editors, b.editors
