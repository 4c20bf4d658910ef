WITH means AS MATERIALIZED (SELECT id, hour_start, avg(temp) AS x FROM usable_readings GROUP BY ALL), pairs AS (
    SELECT station_id AS id, neighbour_id
    FROM station_distances
    WHERE neighbour_id <> station_id AND distance_m <= 100000
        AND station_id IN (SELECT id FROM means) AND neighbour_id IN (SELECT id FROM means)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) <= 3
), shifts AS (
    SELECT pairs.id, neighbour_id, avg(own.x - other.x) AS shift
    FROM pairs
    JOIN means own ON own.id = pairs.id
    JOIN means other ON other.id = neighbour_id AND other.hour_start = own.hour_start
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT shifts.id, other.hour_start, count(*)::INTEGER AS n_stand_ins, avg(other.x + shift) AS temp
FROM shifts
JOIN means other ON other.id = neighbour_id
ANTI JOIN means own ON own.id = shifts.id AND own.hour_start = other.hour_start
GROUP BY ALL
