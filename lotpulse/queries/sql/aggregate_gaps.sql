WITH spans AS (SELECT * FROM sensor_aggregates WHERE window_end > window_start),
gaps AS (
    SELECT
        sensor_type,
        max(window_end) OVER (
            PARTITION BY sensor_type ORDER BY window_start, window_end
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap_start,
        window_start AS gap_end
    FROM spans
    QUALIFY gap_end > gap_start
)
SELECT
    *,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes,
    NOT EXISTS (SELECT 1 FROM spans WHERE window_start < gap_end AND window_end > gap_start)
        AS all_types_down
FROM gaps
