SELECT
    parking_lot,
    time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
    count(*) AS reading_count,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS lag_p50,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS lag_p95,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS lag_p99,
    max(lag) AS lag_max,
    count(*) FILTER (lag > 60) AS over_one_minute,
    count(*) FILTER (lag < 0) AS ahead_count
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag FROM ${readings})
WHERE event_time IS NOT NULL
GROUP BY 1, 2
