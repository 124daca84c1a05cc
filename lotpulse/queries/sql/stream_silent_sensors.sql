SELECT
    sensor_id,
    received_at AS last_seen,
    received_at + INTERVAL 15 MINUTES AS silent_at,
    lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT sensor_id, received_at FROM sensor_readings WHERE sensor_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM sensor_readings)) > silent_at
