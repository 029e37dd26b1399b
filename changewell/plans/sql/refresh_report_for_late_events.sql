-- uses: fresh_report, merged_report
SELECT
    event_date, wiki, event_hour, change_type,
    coalesce(earlier.total_events, 0) AS total_before, coalesce(earlier.bot_events, 0) AS bot_before,
    coalesce(later.total_events, 0) AS total_after, coalesce(later.bot_events, 0) AS bot_after
FROM fresh_report AS earlier FULL JOIN merged_report AS later USING (event_date, wiki, event_hour, change_type)
WHERE total_before <> total_after OR bot_before <> bot_after
