-- uses: details
WITH neighbours AS (
    SELECT
        upstream_partition,
        upstream_offset AS higher,
        lag(upstream_offset) OVER (PARTITION BY upstream_partition ORDER BY upstream_offset) AS lower
    FROM details
    WHERE upstream_partition >= 0 AND upstream_offset >= 0
)
SELECT upstream_partition, lower + 1 AS first_missing, higher - 1 AS last_missing, higher - lower - 1 AS missing_events
FROM neighbours
WHERE higher - lower > 1
