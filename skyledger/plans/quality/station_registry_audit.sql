SELECT id, n_readings, CASE WHEN is_located THEN n_elsewhere END AS n_displaced,
    CASE WHEN NOT is_listed THEN 'unlisted' WHEN n_readings = 0 THEN 'silent' WHEN NOT is_located THEN 'no_position'
        WHEN n_elsewhere > n_readings / 2 THEN 'displaced' ELSE 'ok' END AS status
FROM (
    SELECT coalesce(r.id, s.station_id) AS id, s.station_id IS NOT NULL AS is_listed,
        coalesce(s.lon BETWEEN -180 AND 180 AND s.lat BETWEEN -90 AND 90, false) AS is_located,
        count(r.reading_id) AS n_readings,
        count(*) FILTER (r.lon IS NOT NULL AND r.lat IS NOT NULL AND (r.lon <> trunc(s.lon) OR r.lat <> trunc(s.lat)))
            AS n_elsewhere
    FROM (SELECT * FROM deliveries WHERE id IS NOT NULL) r
    FULL JOIN stations s ON s.station_id = r.id
    GROUP BY ALL
)
