WITH gaps AS (
    SELECT
        sensor_id,
        event_time,
        max(event_time) OVER () AS horizon,
        lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS next_time,
        (epoch_us(coalesce(next_time, horizon)) - epoch_us(event_time)) / 1e6 AS gap,
        if(gap > 900, gap, 0) AS outage
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL
        AND event_time BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 1 MINUTE
)
SELECT
    sensor_id,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    count(*) FILTER (outage > 0) AS outage_count,
    sum(outage) AS outage_seconds,
    max(outage) AS longest_outage_seconds,
    if(sum(gap) = 0, 1, 1 - sum(outage) / sum(gap)) AS uptime
FROM gaps
GROUP BY sensor_id
