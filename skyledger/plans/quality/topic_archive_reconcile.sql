WITH topic AS (
    SELECT id::BIGINT AS id, datetime, list_sort(list(DISTINCT [lon, lat, temp, pressure, humidity, temp_min, temp_max])) AS sent
    FROM topic_readings
    GROUP BY ALL
), archive AS (
    SELECT id, datetime, list_sort(list(DISTINCT [lon, lat, temp, pressure, humidity, temp_min, temp_max])) AS stored
    FROM filled_readings
    GROUP BY ALL
)
SELECT date_trunc('hour', make_timestamp(datetime::BIGINT * 1000000)) AS hour_start,
    count(*) FILTER (stored IS NULL) AS n_topic_only, count(*) FILTER (sent IS NULL) AS n_archive_only,
    count(*) FILTER (sent = stored) AS n_same, count(*) FILTER (sent <> stored) AS n_different
FROM topic FULL JOIN archive USING (id, datetime)
WHERE id <> 0 AND datetime <> 0
GROUP BY ALL
