WITH settings AS (
    SELECT *, round(warning + (range_max - range_min) * shift_percent / 100, 6) AS threshold
    FROM (SELECT *, unnest(range(-20, 21))::INT AS shift_percent FROM alarm_rules)
    JOIN sensor_catalog USING (sensor_type)
),
trials AS (
    SELECT
        sensor_type, shift_percent, threshold, sensor_id,
        if(direction = 'low', value <= threshold, value >= threshold) AS trips
    FROM settings
    LEFT JOIN (SELECT * FROM ${readings} WHERE isfinite(value)) USING (sensor_type)
)
SELECT
    sensor_type, shift_percent, threshold,
    count(*) FILTER (trips) AS alarm_count,
    count(DISTINCT sensor_id) FILTER (trips) AS sensor_count,
    avg(trips::INT) AS alarm_rate
FROM trials
GROUP BY ALL
