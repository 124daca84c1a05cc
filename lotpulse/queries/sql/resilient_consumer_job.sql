WITH feed AS (
    SELECT reading_id AS message_id, received_at, sensor_type, value FROM ${valid_messages}
)
SELECT 'feed' AS destination, * FROM feed
UNION ALL
SELECT 'outbox', * FROM feed WHERE sensor_type = 'distance' AND value < 50
UNION ALL
SELECT 'quarantine', message_id, received_at, NULL, NULL
FROM sensor_messages ANTI JOIN feed USING (message_id)
