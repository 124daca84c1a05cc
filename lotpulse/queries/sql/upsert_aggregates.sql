SELECT sensor_type, window_start, window_end, avg_value, min_value, max_value
FROM (SELECT * FROM aggregate_writes UNION ALL BY NAME SELECT * FROM sensor_aggregates)
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_type, window_start, window_end
    ORDER BY written_at DESC NULLS LAST, write_id DESC
)
