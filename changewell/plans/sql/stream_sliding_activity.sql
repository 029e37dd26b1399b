-- uses: changes
WITH windows AS (
    SELECT wiki, bot, (floor(epoch_second / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS start_second FROM changes
)
SELECT
    wiki, make_timestamptz(start_second * 1000000) AS window_start,
    count(*) AS total_events, count(*) FILTER (bot) AS bot_events, bot_events / total_events AS bot_share
FROM windows
GROUP BY wiki, start_second
