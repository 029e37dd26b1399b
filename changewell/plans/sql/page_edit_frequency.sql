-- uses: changes
WITH gaps AS (
    SELECT wiki, title, epoch_second - lag(epoch_second) OVER (PARTITION BY wiki, title ORDER BY epoch_second) AS gap
    FROM changes
    WHERE change_type = 'edit' AND title IS NOT NULL
)
SELECT wiki, title, count(*) AS edits, avg(gap) AS mean_gap, median(gap)::DOUBLE AS median_gap, max(gap) AS max_gap
FROM gaps
GROUP BY ALL
HAVING count(*) >= 2
