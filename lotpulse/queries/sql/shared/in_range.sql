-- The distinct readings whose value lies in their type's range.
SELECT r.*
FROM ${readings} r
JOIN sensor_catalog USING (sensor_type)
WHERE value BETWEEN range_min AND range_max
