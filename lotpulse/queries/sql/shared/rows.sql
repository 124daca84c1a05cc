-- Every stored row, with the location's fields as columns.
SELECT * EXCLUDE (location), location.*
FROM sensor_readings
