SELECT
    alarm_id, parking_lot, sensor_type, value, received_at AS raised_at,
    received_at + INTERVAL 15 MINUTES AS deadline
FROM ${alarms} a
WHERE severity = 'critical' AND NOT EXISTS (
    SELECT 1
    FROM alarm_acks k
    WHERE k.alarm_id = a.alarm_id
        AND k.acked_at BETWEEN received_at AND received_at + INTERVAL 15 MINUTES
)
