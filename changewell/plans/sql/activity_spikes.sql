-- uses: changes
WITH hours AS (
    SELECT wiki, date_trunc('hour', utc) AS utc_start, count(*) AS n FROM changes WHERE human GROUP BY ALL
), baselines AS (
    SELECT h.wiki, h.utc_start, h.n, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
    FROM hours AS h LEFT JOIN hours AS b
        ON b.wiki = h.wiki AND b.utc_start < h.utc_start AND b.utc_start >= h.utc_start - INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT
    wiki, make_timestamptz(epoch_us(utc_start)) AS hour_start, n AS human_events,
    total / 24 AS baseline_mean, sqrt((24 * squares - total * total) / 576) AS baseline_sd
FROM baselines
WHERE n >= 10 AND 24 * n > total AND (24 * n - total) * (24 * n - total) > 9 * (24 * squares - total * total)
