SELECT
    reading_id, sensor_id, sensor_type, event_time, value,
    list_avg(baseline) AS baseline_mean,
    list_stddev_samp(baseline) AS baseline_sd,
    (value - baseline_mean) / baseline_sd AS z_score
FROM (
    SELECT
        *,
        list(value) OVER (
            PARTITION BY sensor_id, sensor_type ORDER BY n
            ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM ${series}
)
WHERE n > 20 AND list_min(baseline) < list_max(baseline) AND abs(z_score) > 3.000001
