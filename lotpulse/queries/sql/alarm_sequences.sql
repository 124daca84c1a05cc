WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_type) AS type_count
    FROM ${alarms}
    WHERE event_time IS NOT NULL AND parking_lot || floor || section IS NOT NULL
)
SELECT
    a.sensor_type AS first_type,
    b.sensor_type AS next_type,
    a.type_count AS first_count,
    count(DISTINCT a.alarm_id) AS followed_count,
    followed_count / first_count AS follow_rate
FROM used a
JOIN used b USING (parking_lot, floor, section)
WHERE b.sensor_type <> a.sensor_type
    AND b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 10 MINUTES
GROUP BY 1, 2, 3
