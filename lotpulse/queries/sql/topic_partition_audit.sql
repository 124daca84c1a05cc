SELECT
    topic_partition,
    count(*) AS message_count,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(topic_offset) AS first_offset,
    max(topic_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count,
    sum(gap)::BIGINT AS missing_offsets,
    max(gap) AS longest_gap,
    max(received_at) AS last_received
FROM (
    SELECT *, greatest(0, topic_offset - lag(topic_offset) OVER by_offset - 1) AS gap
    FROM sensor_messages
    WINDOW by_offset AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
GROUP BY ALL
