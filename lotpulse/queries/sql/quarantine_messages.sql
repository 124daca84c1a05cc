SELECT
    message_id,
    received_at,
    CASE
        WHEN is_malformed THEN 'malformed'
        WHEN sensor_type IS NULL THEN 'missing_type'
        WHEN event_time IS NULL THEN 'bad_timestamp'
        WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value'
    END AS reason,
    octet_length(payload)::INT AS payload_bytes
FROM ${decoded}
WHERE reason IS NOT NULL
