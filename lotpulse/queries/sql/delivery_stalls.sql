WITH overdue AS (
    SELECT
        *,
        received_at > lag(received_at) OVER arrival + INTERVAL 1 MINUTE AS starts_rush
    FROM (SELECT DISTINCT ON (reading_id) * FROM ${graded_rows})
    WHERE parking_lot || floor || section IS NOT NULL
        AND received_at > event_time + INTERVAL 5 MINUTES
        AND received_at <= event_time + INTERVAL 24 HOURS
    WINDOW arrival AS (PARTITION BY parking_lot, floor, section ORDER BY received_at, reading_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_rush) OVER arrival AS rush
    FROM overdue
    WINDOW arrival AS (PARTITION BY parking_lot, floor, section ORDER BY received_at, reading_id)
)
SELECT
    parking_lot, floor, section,
    min(event_time) AS stalled_at,
    max(received_at) AS delivered_at,
    count(*) AS reading_count,
    count(severity) AS delayed_alarms,
    count(*) FILTER (severity = 'critical') AS delayed_critical
FROM numbered
GROUP BY parking_lot, floor, section, rush
HAVING count(*) >= 10
