SELECT message_id, received_at, octet_length(payload)::INT AS payload_bytes
FROM sensor_messages
QUALIFY payload IS NULL OR coalesce(
    lag(received_at) OVER (PARTITION BY payload ORDER BY received_at, message_id)
        < received_at - INTERVAL 10 MINUTES,
    true
)
