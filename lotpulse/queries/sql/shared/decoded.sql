-- Each message with whatever is readable of its fields.
SELECT
    message_id,
    received_at,
    payload,
    body IS NULL OR coalesce(json_type(body, '$.value'), 'NULL')
        NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AS is_malformed,
    body ->> '$.sensor_id' AS sensor_id,
    body ->> '$.sensor_type' AS sensor_type,
    CASE WHEN json_type(body, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (body ->> '$.value')::DOUBLE END AS value,
    CASE WHEN regexp_full_match(
        body ->> '$.timestamp',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
    ) THEN try_cast(body ->> '$.timestamp' AS TIMESTAMPTZ) END AS event_time,
    body ->> '$.location.parking_lot' AS parking_lot,
    body ->> '$.location.floor' AS floor,
    body ->> '$.location.section' AS section,
    body ->> '$.metadata.unit' AS unit,
    body ->> '$.metadata.description' AS description
FROM ${json_objects}
