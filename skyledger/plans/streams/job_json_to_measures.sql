SELECT id AS idcity, TRY_CAST(max(temp)::BIGINT - 273 AS INTEGER) AS maxtemp,
    TRY_CAST(min(temp)::BIGINT - 273 AS INTEGER) AS mintemp,
    avg(humidity)::FLOAT AS avghumed, avg(pressure)::FLOAT AS avgpres,
    make_timestamp((datetime::BIGINT - k) * 1000000) AS start_window
FROM (
    SELECT coalesce(COLUMNS('^(lon|lat|temp|pressure|humidity|id|datetime)$'), 0) AS '\1' FROM parsed_json
), range(2) AS steps(k)
GROUP BY id, lon, lat, start_window
