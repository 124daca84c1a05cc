WITH states AS (
    SELECT
        *,
        row_number() OVER arrival AS n,
        coalesce(
            last_value(nullif(coalesce(severity, 'normal'), 'warning') IGNORE NULLS) OVER arrival,
            'normal'
        ) = 'critical' AS is_latched
    FROM (SELECT DISTINCT ON (reading_id) * FROM ${graded_rows})
    WHERE sensor_id IS NOT NULL AND isfinite(value) AND direction IS NOT NULL
    WINDOW arrival AS (PARTITION BY sensor_id, sensor_type ORDER BY received_at, reading_id)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (NOT is_latched) OVER arrival AS latch,
        lead(received_at) OVER arrival AS next_received
    FROM states
    WINDOW arrival AS (PARTITION BY sensor_id, sensor_type ORDER BY n)
)
SELECT
    arg_min(reading_id, n) AS alarm_id,
    sensor_id,
    sensor_type,
    min(received_at) AS opened_at,
    last(next_received ORDER BY n) AS closed_at,
    count(*) AS reading_count,
    if(direction = 'low', min(value), max(value)) AS worst_value
FROM numbered
WHERE is_latched
GROUP BY sensor_id, sensor_type, direction, latch
