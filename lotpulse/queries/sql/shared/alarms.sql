-- Every alarm once, with its earliest acknowledgement.
SELECT DISTINCT ON (reading_id)
    reading_id AS alarm_id,
    *,
    (SELECT min(acked_at) FROM alarm_acks k WHERE k.alarm_id = reading_id) AS acked_at
FROM ${graded_rows}
WHERE severity IS NOT NULL
