SELECT id, min(measured_at) AS spell_start, max(measured_at) AS spell_end, count(*) AS n_readings,
    min(temp) - 273 AS lowest_celsius, first(measured_at ORDER BY temp, t) AS lowest_at
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY t) AS spell
    FROM (
        SELECT *, CASE WHEN lag(temp) OVER in_order < 273 AND t - lag(t) OVER in_order <= 14400 THEN 0 ELSE 1 END AS starts
        FROM temp_series
        WINDOW in_order AS (PARTITION BY id ORDER BY t)
    )
)
WHERE temp < 273
GROUP BY id, spell
