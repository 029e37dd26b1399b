-- uses: changes
WITH paced AS (
    SELECT wiki, editor, count(*) OVER (PARTITION BY wiki, editor, date_trunc('minute', utc)) >= 10 AS fast
    FROM changes
    WHERE human AND editor IS NOT NULL
)
SELECT
    wiki, count(*) AS human_events, count(*) FILTER (fast) AS fast_events,
    count(DISTINCT editor) FILTER (fast) AS fast_accounts, fast_events / human_events AS fast_share
FROM paced
GROUP BY wiki
