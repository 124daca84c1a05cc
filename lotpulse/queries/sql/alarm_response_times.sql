SELECT
    parking_lot, severity,
    count(*) AS alarm_count,
    count(wait) AS acked_count,
    avg(wait) AS mean_seconds,
    median(wait) AS median_seconds,
    max(wait) AS max_seconds
FROM (
    SELECT
        *,
        if(acked_at < received_at, 0, epoch_us(acked_at) - epoch_us(received_at)) / 1e6 AS wait
    FROM ${alarms}
)
GROUP BY ALL
