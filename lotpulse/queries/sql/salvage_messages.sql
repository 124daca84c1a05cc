WITH mended AS (
    SELECT
        d.*,
        CASE WHEN regexp_full_match(body ->> '$.value', '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(body ->> '$.value' AS DOUBLE) END AS number
    FROM ${decoded} d
    JOIN ${json_objects} USING (message_id)
)
SELECT
    message_id AS reading_id,
    sensor_id,
    sensor_type,
    number AS value,
    coalesce(mended.event_time, received_at) AS event_time,
    parking_lot, floor, section,
    mended.value IS NULL AS was_quoted,
    mended.event_time IS NULL AS was_untimed
FROM mended
WHERE sensor_type IS NOT NULL AND isfinite(number)
    AND message_id NOT IN (SELECT reading_id FROM ${valid_messages})
