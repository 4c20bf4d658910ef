SELECT day, kind, row_number() OVER (PARTITION BY day, kind ORDER BY sign * temp, id)::INTEGER AS place, id,
    temp - 273 AS celsius, measured_at AS reached_at, name
FROM (
    SELECT * FROM usable_readings, (VALUES ('hottest', -1), ('coldest', 1)) AS kinds(kind, sign)
    QUALIFY row_number() OVER (PARTITION BY day, kind, id ORDER BY sign * temp, datetime) = 1
)
LEFT JOIN stations ON station_id = id
QUALIFY place <= 10
