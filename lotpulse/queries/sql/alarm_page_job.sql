WITH refreshes(refresh_number, seen_until) AS (
    VALUES (1, TIMESTAMPTZ '2025-03-11 12:00:00+00'), (2, TIMESTAMPTZ 'infinity')
),
seen AS (
    SELECT
        *,
        coalesce(acked_at < seen_until, false) AS acknowledged,
        count(*) FILTER (severity = 'critical' AND NOT acknowledged) OVER page AS critical_count,
        count(*) FILTER (severity = 'warning' AND NOT acknowledged) OVER page AS warning_count,
        max(received_at) OVER page AS last_update
    FROM ${alarms} JOIN refreshes ON received_at < seen_until
    WINDOW page AS (PARTITION BY refresh_number)
),
views AS (
    SELECT *, unnest(list_distinct([sensor_type, ''])) AS type_filter
    FROM (SELECT *, unnest([severity, '']) AS severity_filter FROM seen)
)
SELECT
    refresh_number,
    severity_filter,
    type_filter,
    (row_number() OVER (
        PARTITION BY refresh_number, severity_filter, type_filter
        ORDER BY received_at DESC, alarm_id DESC
    ))::INT AS position,
    alarm_id, received_at, sensor_type, value, severity, parking_lot, floor, section, acknowledged,
    critical_count, warning_count, last_update
FROM views
QUALIFY position <= 10
