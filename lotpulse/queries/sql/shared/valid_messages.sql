-- The messages that hold a usable reading.
SELECT message_id AS reading_id, * EXCLUDE (message_id, payload, is_malformed)
FROM ${decoded}
WHERE sensor_type IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)
