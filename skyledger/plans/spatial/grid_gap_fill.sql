WITH RECURSIVE steps AS (
    SELECT 0 AS step, day, CASE WHEN lon = 180 THEN -180 ELSE lon END AS lon, lat, avg(temp) AS temp, 0 AS fill_round
    FROM usable_readings
    WHERE has_position
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT step + 1, day, ((lon + east + 540) % 360 - 180)::INTEGER, (lat + north)::INTEGER,
        coalesce(max(temp) FILTER (east = 0 AND north = 0), avg(temp)),
        coalesce(max(fill_round) FILTER (east = 0 AND north = 0), step + 1)
    FROM steps, range(-1, 2) AS a(east), range(-1, 2) AS b(north)
    WHERE step < 3 AND lat + north BETWEEN -90 AND 90
    GROUP BY step, 2, 3, 4
)
SELECT day, lon, lat, temp, fill_round FROM steps WHERE step = 3
