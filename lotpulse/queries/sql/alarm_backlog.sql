WITH events AS (
    SELECT parking_lot, severity, received_at AS moment, 1 AS change FROM ${alarms}
    UNION ALL
    SELECT parking_lot, severity, greatest(received_at, acked_at), -1
    FROM ${alarms}
    WHERE acked_at IS NOT NULL
)
SELECT
    parking_lot,
    slot_start,
    count(*) FILTER (change = 1) AS opened,
    count(*) FILTER (change = -1) AS closed,
    (sum(sum(if(severity = 'critical', change, 0))) OVER in_time)::BIGINT AS active_critical,
    (sum(sum(if(severity = 'warning', change, 0))) OVER in_time)::BIGINT AS active_warning
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, moment) AS slot_start FROM events)
GROUP BY parking_lot, slot_start
WINDOW in_time AS (PARTITION BY parking_lot ORDER BY slot_start)
