WITH RECURSIVE observed AS (
    SELECT id, (hour_start, floor(lon / 5), floor(lat / 5)) AS slot, avg(temp) AS x
    FROM usable_readings
    WHERE has_position
    GROUP BY 1, 2
    QUALIFY count(*) OVER (PARTITION BY slot) >= 2
), offsets AS (
    SELECT 0 AS iteration, id, count(*) AS n_slots, 0::DOUBLE AS offset_kelvin FROM observed GROUP BY id
    UNION ALL
    SELECT iteration + 1, id, count(*), avg(x - level)
    FROM (SELECT *, avg(x - offset_kelvin) OVER (PARTITION BY slot) AS level FROM observed JOIN offsets USING (id))
    WHERE iteration < 10
    GROUP BY iteration, id
)
SELECT id, n_slots, offset_kelvin FROM offsets WHERE iteration = 10
