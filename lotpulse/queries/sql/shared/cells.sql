-- The mean of each type's in-range values per section and quarter hour.
SELECT
    parking_lot, floor, section, sensor_type,
    time_bucket(INTERVAL 15 MINUTES, event_time) AS slot_start,
    avg(value) AS mean,
    count(*) AS reading_count
FROM ${in_range}
WHERE event_time IS NOT NULL AND parking_lot || floor || section IS NOT NULL
GROUP BY ALL
