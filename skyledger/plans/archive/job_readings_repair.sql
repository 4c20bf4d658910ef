WITH converted AS (
    SELECT *, IF(temp BETWEEN -93 AND 67 AND temp <> 0, temp + 273, temp) AS t,
        IF(pressure BETWEEN 50000 AND 110000, pressure // 100, pressure) AS p,
        IF(lon BETWEEN 181 AND 360, lon - 360, lon) AS x
    FROM (SELECT DISTINCT * FROM readings)
), checked AS (
    SELECT *, IF(x BETWEEN -180 AND 180, x, NULL) AS ok_x, IF(lat BETWEEN -90 AND 90, lat, NULL) AS ok_y,
        IF(temp_min BETWEEN 180 AND 340, temp_min, NULL) AS low, IF(temp_max BETWEEN 180 AND 340, temp_max, NULL) AS high
    FROM converted
), mended AS (
    SELECT r.*, (ok_x IS NULL OR ok_y IS NULL) AND s.station_id IS NOT NULL AS restored, [
        IF(restored, trunc(s.lon)::INTEGER, ok_x), IF(restored, trunc(s.lat)::INTEGER, ok_y),
        IF(t BETWEEN 180 AND 340, t, NULL), IF(p BETWEEN 500 AND 1100, p, NULL),
        IF(humidity BETWEEN 1 AND 100, humidity, NULL), IF(low > high, high, low), IF(low > high, low, high)] AS v
    FROM checked r
    LEFT JOIN stations s ON s.station_id = r.id AND s.lon BETWEEN -180 AND 180 AND s.lat BETWEEN -90 AND 90
)
SELECT reading_id, v[1] AS lon, v[2] AS lat, v[3] AS temp, v[4] AS pressure, v[5] AS humidity, v[6] AS temp_min,
    v[7] AS temp_max, id, datetime, concat_ws(',',
        IF(v[1] IS DISTINCT FROM m.lon, 'lon', NULL), IF(v[2] IS DISTINCT FROM m.lat, 'lat', NULL),
        IF(v[3] IS DISTINCT FROM m.temp, 'temp', NULL), IF(v[4] IS DISTINCT FROM m.pressure, 'pressure', NULL),
        IF(v[5] IS DISTINCT FROM m.humidity, 'humidity', NULL), IF(v[6] IS DISTINCT FROM m.temp_min, 'temp_min', NULL),
        IF(v[7] IS DISTINCT FROM m.temp_max, 'temp_max', NULL)) AS changed
FROM mended m
