WITH kept AS (
    SELECT * FROM deliveries
    WHERE id <> 0 AND datetime <> 0 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
    QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY reading_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datetime)
        - row_number() OVER (PARTITION BY id, lon, lat ORDER BY datetime) AS period
    FROM kept
)
SELECT id, min(measured_at) AS valid_from,
    lead(min(measured_at)) OVER (PARTITION BY id ORDER BY min(measured_at)) AS valid_to, lon, lat, count(*) AS n_readings
FROM numbered
GROUP BY id, lon, lat, period
