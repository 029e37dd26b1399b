-- uses: details
WITH creations AS (
    SELECT
        wiki,
        utc_date,
        (
            SELECT min(epoch_us(d.utc) - epoch_us(c.utc)) / 1000000 FROM details AS d
            WHERE d.change_type = 'log'
                AND (d.doc ->> '$.log_type') = 'delete' AND (d.doc ->> '$.log_action') = 'delete'
                AND d.wiki = c.wiki AND d.title = c.title AND d.utc BETWEEN c.utc AND c.utc + INTERVAL 7 DAYS
        ) AS lifetime
    FROM details AS c
    WHERE change_type = 'new' AND title IS NOT NULL
)
SELECT wiki, utc_date AS event_date, count(*) AS created, count(lifetime) AS deleted, avg(lifetime) AS mean_lifetime
FROM creations
GROUP BY ALL
