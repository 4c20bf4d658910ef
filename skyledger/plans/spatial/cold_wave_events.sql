WITH RECURSIVE placed AS (
    SELECT id, temp, hour_start, (floor(IF(lon = 180, -180, lon) / 5) * 5)::INTEGER AS x,
        (floor(least(lat, 89) / 5) * 5)::INTEGER AS y
    FROM usable_readings
    WHERE has_position
), patches AS MATERIALIZED (
    SELECT hour_start, x, y, row_number() OVER (ORDER BY hour_start, x, y) AS patch
    FROM placed
    GROUP BY hour_start, x, y
    HAVING avg(temp) < 273
), touching AS MATERIALIZED (
    SELECT a.patch, b.patch AS other
    FROM patches a
    CROSS JOIN (VALUES (-1), (0), (1)) AS steps(hours)
    JOIN patches b ON b.hour_start = a.hour_start + to_hours(hours)
    WHERE abs(a.x - b.x) IN (0, 5, 355) AND abs(a.y - b.y) <= 5
), reached(patch, origin) AS (
    -- An event's first patch touches no earlier one, so only such patches need to spread.
    SELECT patch, patch FROM touching GROUP BY patch HAVING min(other) = patch
    UNION
    SELECT other, origin FROM reached JOIN touching USING (patch) WHERE other > origin
), labelled AS (
    SELECT *, count(*) OVER (PARTITION BY event, hour_start) AS cells_in_hour
    FROM patches JOIN (SELECT patch, min(origin) AS event FROM reached GROUP BY patch) USING (patch)
)
SELECT min(hour_start) AS start_hour, arg_min(x, patch) AS start_lon, arg_min(y, patch) AS start_lat,
    max(hour_start) AS end_hour, count(DISTINCT patch) AS n_patches, count(DISTINCT (x, y)) AS n_cells,
    max(cells_in_hour) AS peak_cells, count(DISTINCT id) AS n_stations, min(temp) - 273 AS lowest_celsius
FROM labelled JOIN placed USING (hour_start, x, y)
GROUP BY event
