SELECT id, datetime, reading_id, lon, lat, temp, pressure, humidity, temp_min, temp_max,
    count(*) OVER same_second AS n_deliveries,
    count(DISTINCT (lon, lat, temp, pressure, humidity, temp_min, temp_max)) OVER same_second AS n_versions
FROM deliveries
WHERE id <> 0 AND datetime <> 0
WINDOW same_second AS (PARTITION BY id, datetime)
QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY arrived_at DESC, reading_id DESC) = 1
