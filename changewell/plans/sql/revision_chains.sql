-- uses: details
WITH RECURSIVE revisions AS (
    SELECT r.wiki, r.new_revision AS revision_id, min(p.new_revision) AS parent
    FROM details AS r LEFT JOIN (SELECT DISTINCT wiki, new_revision FROM details) AS p
        ON p.wiki = r.wiki AND p.new_revision = r.old_revision AND p.new_revision < r.new_revision
    WHERE r.new_revision IS NOT NULL
    GROUP BY ALL
), chains AS (
    SELECT wiki, revision_id, revision_id AS root_revision, 0::BIGINT AS chain_depth FROM revisions WHERE parent IS NULL
    UNION ALL
    SELECT r.wiki, r.revision_id, root_revision, chain_depth + 1
    FROM chains AS c JOIN revisions AS r ON r.wiki = c.wiki AND r.parent = c.revision_id
)
SELECT * FROM chains
