SELECT
    count(*) FILTER (acked_at IS NULL AND severity = 'critical') AS critical_count,
    count(*) FILTER (acked_at IS NULL AND severity = 'warning') AS warning_count,
    count(*) FILTER (acked_at IS NULL) AS active_count,
    max(received_at) AS last_update
FROM ${alarms}
