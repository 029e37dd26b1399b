-- uses: changes
WITH edits AS (
    SELECT
        wiki, editor, epoch_second,
        epoch_second - lag(epoch_second) OVER (PARTITION BY wiki, editor ORDER BY epoch_second) AS pause
    FROM changes
    WHERE change_type IN ('edit', 'new') AND human AND editor IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY wiki, editor ORDER BY epoch_second) AS session_no
    FROM edits
), spans AS (
    SELECT wiki, editor, session_no, count(*) AS edits, max(epoch_second) - min(epoch_second) AS duration
    FROM numbered
    GROUP BY ALL
)
SELECT
    wiki, count(*) AS sessions, count(DISTINCT editor) AS editors, count(*) FILTER (edits = 1) AS single_edit_sessions,
    avg(edits) AS mean_edits, median(duration)::DOUBLE AS median_seconds, max(duration) AS max_seconds
FROM spans
GROUP BY wiki
