-- uses: changes
WITH days AS (SELECT wiki, utc_date, count(*) AS n FROM changes GROUP BY ALL)
SELECT
    d.wiki, d.utc_date AS event_date, d.n AS events,
    (d.n - coalesce(sum(e.n) FILTER (e.utc_date = d.utc_date - 1), 0))::BIGINT AS day_change,
    sum(e.n) FILTER (e.utc_date >= d.utc_date - 6) / 7 AS week_mean,
    sum(e.n)::BIGINT AS events_to_date
FROM days AS d JOIN days AS e ON e.wiki = d.wiki AND e.utc_date <= d.utc_date
GROUP BY d.wiki, d.utc_date, d.n
