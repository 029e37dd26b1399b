-- uses: messages
SELECT
    make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(received_at))))) AS hour_start,
    reject_reason,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM messages
GROUP BY 1, 2
QUALIFY reject_reason IS NOT NULL
