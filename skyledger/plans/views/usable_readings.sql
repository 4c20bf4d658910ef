-- The deliveries with a station, a time and a possible temperature. Other impossible values are null.
SELECT *, measured_at::DATE AS day, date_trunc('hour', measured_at) AS hour_start,
    CASE WHEN pressure BETWEEN 500 AND 1100 THEN pressure END AS good_pressure,
    CASE WHEN humidity BETWEEN 1 AND 100 THEN humidity END AS good_humidity,
    lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AS has_position
FROM deliveries
WHERE id IS NOT NULL AND datetime IS NOT NULL AND temp BETWEEN 180 AND 340
