WITH points AS (
    SELECT *, lag(severity) OVER (PARTITION BY sensor_id, sensor_type ORDER BY n) AS before
    FROM ${series}
)
SELECT
    sensor_id,
    sensor_type,
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    count(*) AS episode_count,
    min(event_time) AS first_started_at,
    max(event_time) AS last_started_at
FROM points
WHERE severity IS NOT NULL AND before IS NULL
GROUP BY ALL
HAVING count(*) >= 3
