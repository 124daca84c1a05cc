WITH sensors AS (
    SELECT
        parking_lot, sensor_id,
        count(*) AS reading_count,
        count(severity) AS alarm_count,
        count(*) FILTER (severity = 'critical') AS critical_count
    FROM (SELECT DISTINCT ON (reading_id) * FROM ${graded_rows})
    WHERE parking_lot IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT
    parking_lot,
    (row_number() OVER (lot ORDER BY alarm_count DESC, critical_count DESC, sensor_id))::INT
        AS position,
    sensor_id, alarm_count, critical_count,
    alarm_count / reading_count AS alarm_rate,
    alarm_count / sum(alarm_count) OVER lot AS lot_share
FROM sensors
WHERE alarm_count > 0
WINDOW lot AS (PARTITION BY parking_lot)
QUALIFY position <= 5
