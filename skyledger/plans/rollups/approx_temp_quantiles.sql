SELECT day, floor(least(lat, 89) / 10)::INTEGER * 10 AS lat_band, count(*) AS n_readings,
    list_sort(list(temp))[(5 * count(*) + 99) // 100] AS p05,
    list_sort(list(temp))[(50 * count(*) + 99) // 100] AS p50,
    list_sort(list(temp))[(95 * count(*) + 99) // 100] AS p95
FROM usable_readings
WHERE lat BETWEEN -90 AND 90
GROUP BY ALL
