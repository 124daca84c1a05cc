WITH top_level AS (
    SELECT message_id, received_at, member.key, member.value, member.type
    FROM ${json_objects}, json_each(body) member
),
fields AS (
    SELECT message_id, received_at, key AS field_path, type FROM top_level
    UNION ALL
    SELECT message_id, received_at, parent.key || '.' || child.key, child.type
    FROM top_level parent, json_each(parent.value) child
    WHERE parent.type = 'OBJECT'
)
SELECT
    field_path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(type)
    END AS json_kind,
    count(DISTINCT message_id) AS message_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM fields
GROUP BY ALL
