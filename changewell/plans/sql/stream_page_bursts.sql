-- uses: changes
WITH paused AS (
    SELECT *, epoch_us(utc) - lag(epoch_us(utc)) OVER (PARTITION BY wiki, title ORDER BY utc) AS pause
    FROM changes
    WHERE change_type IN ('edit', 'new') AND title IS NOT NULL AND human
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY wiki, title ORDER BY utc) AS burst_no FROM paused
)
SELECT
    wiki, title, min(timestamp_event) AS started_at, max(timestamp_event) AS ended_at,
    count(*) AS edits, count(DISTINCT editor) AS editors
FROM numbered
GROUP BY wiki, title, burst_no
HAVING edits >= 5 AND editors >= 3
