-- uses: details
SELECT
    wiki,
    try_cast(namespace AS INTEGER) AS namespace,
    count(*) FILTER (change_type = 'edit') AS edit_events,
    count(*) FILTER (change_type = 'new') AS new_events,
    count(*) FILTER (change_type = 'log') AS log_events,
    count(*) FILTER (change_type = 'categorize') AS categorize_events,
    count(*) FILTER (change_type = 'external') AS external_events,
    count(*) - edit_events - new_events - log_events - categorize_events - external_events AS other_events
FROM details
GROUP BY 1, 2
