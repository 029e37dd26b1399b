-- uses: fresh_report
SELECT
    event_date, wiki, event_hour, change_type,
    CASE WHEN kept.wiki IS NULL THEN 'not_stored' WHEN fresh.wiki IS NULL THEN 'left_behind' ELSE 'stale' END AS status,
    kept.total_events AS stored_total, kept.bot_events AS stored_bot,
    fresh.total_events AS fresh_total, fresh.bot_events AS fresh_bot
FROM stored_hourly_counts AS kept FULL JOIN fresh_report AS fresh USING (event_date, wiki, event_hour, change_type)
WHERE status <> 'stale' OR stored_total IS DISTINCT FROM fresh_total OR stored_bot IS DISTINCT FROM fresh_bot
