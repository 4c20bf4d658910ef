WITH highs AS (SELECT id, hour_start, max(temp) AS max_temp FROM usable_readings GROUP BY ALL)
SELECT own.id, own.hour_start, own.max_temp, count(*) AS n_neighbours, median(other.max_temp) AS neighbour_median,
    abs(own.max_temp - median(other.max_temp)) > 5 AS suspect
FROM highs own
JOIN station_distances ON station_id = own.id AND neighbour_id <> own.id AND distance_m <= 50000
JOIN highs other ON other.id = neighbour_id AND other.hour_start = own.hour_start
GROUP BY own.id, own.hour_start, own.max_temp
HAVING count(*) >= 3
