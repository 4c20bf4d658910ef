SELECT id, day + k::INTEGER AS day, sum(seconds)::BIGINT AS covered_seconds, sum(seconds * temp) / sum(seconds) AS avg_temp
FROM (
    SELECT *, CASE WHEN k = 0 THEN least(until, midnight) - t ELSE until - midnight END AS seconds
    FROM (
        SELECT id, day, t, temp, least(lead(t) OVER (PARTITION BY id ORDER BY t), t + 10800) AS until,
            (floor(t / 86400)::BIGINT + 1) * 86400 AS midnight
        FROM temp_series
    ), range(2) AS steps(k)
)
WHERE seconds > 0
GROUP BY 1, 2
