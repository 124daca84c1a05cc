WITH seconds AS (
    SELECT second_start, count(*) AS events, count(*) FILTER (is_debut) AS new_types
    FROM (
        SELECT
            date_trunc('second', received_at) AS second_start,
            sensor_type IS NOT NULL
                AND 1 = row_number() OVER (PARTITION BY sensor_type ORDER BY received_at)
                AS is_debut
        FROM sensor_readings
    )
    GROUP BY ALL
)
SELECT
    second_start,
    events::DOUBLE AS events_per_second,
    (sum(events) OVER (ORDER BY second_start))::BIGINT AS total_events,
    (sum(new_types) OVER (ORDER BY second_start))::BIGINT AS active_sensors
FROM seconds
