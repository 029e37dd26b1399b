WITH sizes AS (
    SELECT
        event_date, wiki, event_hour,
        count(*) AS stored_rows, coalesce(sum(strlen(raw_json)), 0)::BIGINT AS json_bytes
    FROM changes_raw
    GROUP BY ALL
)
SELECT
    event_date, wiki, event_hour,
    (row_number() OVER (ORDER BY json_bytes DESC, event_date, wiki, event_hour))::INTEGER AS size_rank,
    stored_rows, json_bytes, stored_rows / avg(stored_rows) OVER () AS times_mean
FROM sizes
QUALIFY size_rank <= 100
