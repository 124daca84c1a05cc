SELECT reading_id, sensor_id, sensor_type, value, event_time, place.*, unit, description
FROM (
    SELECT
        *,
        if(
            coalesce(location.parking_lot, location.floor, location.section) IS NULL,
            {'parking_lot': 'A', 'floor': '1', 'section': 'B'},
            location
        ) AS place
    FROM sensor_samples
)
JOIN sensor_catalog USING (sensor_type)
