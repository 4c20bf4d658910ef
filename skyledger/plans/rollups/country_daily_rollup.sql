SELECT day, country, count(*) AS n_stations, sum(n)::BIGINT AS n_readings, min(low) AS min_temp, max(high) AS max_temp,
    avg(mean) AS avg_temp
FROM (
    SELECT *, unnest([coalesce(code, 'unknown'), 'all']) AS country
    FROM (
        SELECT id, day, count(*) AS n, min(temp) AS low, max(temp) AS high, avg(temp) AS mean
        FROM usable_readings
        GROUP BY ALL
    )
    LEFT JOIN station_countries ON station_id = id
)
GROUP BY ALL
