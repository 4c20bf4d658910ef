SELECT day, rule, count(*) FILTER (passed) AS n_passed, count(*) FILTER (NOT passed) AS n_failed,
    count(*) FILTER (passed IS NULL) AS n_skipped
FROM (
    SELECT arrived_utc::DATE AS day,
        unnest(['lon', 'lat', 'temp', 'pressure', 'humidity', 'temp_order', 'clock']) AS rule,
        unnest([
            lon BETWEEN -180 AND 180, lat BETWEEN -90 AND 90, temp BETWEEN 180 AND 340,
            pressure BETWEEN 500 AND 1100, humidity BETWEEN 1 AND 100,
            CASE WHEN temp_min IS NOT NULL AND temp_max IS NOT NULL THEN temp BETWEEN temp_min AND temp_max END,
            datetime > 0 AND delay >= -60
        ]) AS passed
    FROM deliveries
)
GROUP BY ALL
