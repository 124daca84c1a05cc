WITH marked AS (
    SELECT
        *,
        event_time > INTERVAL 10 MINUTES
            + lag(event_time) OVER (PARTITION BY parking_lot ORDER BY event_time) AS starts_anew
    FROM ${alarms}
    WHERE parking_lot IS NOT NULL
        AND event_time BETWEEN received_at - INTERVAL 1 HOUR AND received_at
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_anew) OVER (PARTITION BY parking_lot ORDER BY event_time) AS burst
    FROM marked
)
SELECT
    parking_lot,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS alarm_count,
    count(*) FILTER (severity = 'critical') AS critical_count,
    count(DISTINCT sensor_type)::INT AS type_count
FROM numbered
GROUP BY parking_lot, burst
