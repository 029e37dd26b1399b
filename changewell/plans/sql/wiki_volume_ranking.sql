SELECT
    wiki,
    count(*) AS total_events,
    count(*) FILTER (bot IS NOT TRUE) AS human_events,
    total_events / sum(total_events) OVER () AS share,
    (rank() OVER (ORDER BY total_events DESC))::INTEGER AS total_rank,
    (rank() OVER (ORDER BY human_events DESC))::INTEGER AS human_rank
FROM changes_raw
GROUP BY wiki
