SELECT
    parking_lot,
    a.sensor_type AS type_a,
    b.sensor_type AS type_b,
    lag_minutes,
    count(*) AS pair_count,
    CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 1e-9
        THEN corr(a.mean, b.mean) END AS correlation
FROM (SELECT *, unnest([0, 15, 30]) AS lag_minutes FROM ${cells}) a
JOIN ${cells} b USING (parking_lot, floor, section)
WHERE a.sensor_type <> b.sensor_type AND b.slot_start = a.slot_start + to_minutes(lag_minutes)
GROUP BY 1, 2, 3, 4
HAVING pair_count >= 10
