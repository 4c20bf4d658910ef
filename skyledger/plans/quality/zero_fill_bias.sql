SELECT id, field, count(*) AS n_readings, count(*) - count(value) AS n_null, min(value) AS min_known,
    avg(value) AS avg_known, min(coalesce(value, 0)) AS min_filled, avg(coalesce(value, 0)) AS avg_filled
FROM (
    SELECT id, unnest(['temp', 'pressure', 'humidity']) AS field, unnest([temp, pressure, humidity]) AS value
    FROM deliveries
    WHERE id IS NOT NULL
)
GROUP BY ALL
