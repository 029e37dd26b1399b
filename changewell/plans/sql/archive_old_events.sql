-- uses: changes, fresh_report
WITH saved AS (
    SELECT * FROM fresh_report WHERE event_date < DATE '2024-03-04'
), counts AS (
    SELECT event_date, wiki, sum(total_events) AS events, sum(bot_events) AS bots
    FROM (
        SELECT * FROM saved
        UNION ALL BY NAME
        SELECT * FROM stored_hourly_counts ANTI JOIN saved USING (event_date, wiki, event_hour, change_type)
    )
    GROUP BY ALL
), stored AS (
    SELECT utc_date AS event_date, wiki, count(*) AS stored_rows FROM changes GROUP BY ALL
)
SELECT
    event_date, wiki,
    if(event_date < DATE '2024-03-04', 0, coalesce(stored_rows, 0)) AS raw_rows,
    if(event_date < DATE '2024-03-04', coalesce(stored_rows, 0), 0) AS archived_rows,
    coalesce(events, 0)::BIGINT AS counted_events,
    coalesce(bots, 0)::BIGINT AS counted_bots
FROM stored FULL JOIN counts USING (event_date, wiki)
