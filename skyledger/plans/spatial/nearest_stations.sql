SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id)::INTEGER AS place,
    neighbour_id, distance_m
FROM station_distances
WHERE neighbour_id <> station_id AND distance_m <= 100000
QUALIFY place <= 3
