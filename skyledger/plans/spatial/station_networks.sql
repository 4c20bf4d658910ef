WITH RECURSIVE links AS (SELECT station_id, neighbour_id FROM station_distances WHERE distance_m <= 50000),
reached AS (
    SELECT station_id, neighbour_id FROM links
    UNION
    SELECT reached.station_id, links.neighbour_id FROM reached JOIN links ON links.station_id = reached.neighbour_id
)
SELECT station_id, min(neighbour_id) AS network_id, count(*) AS n_stations FROM reached GROUP BY ALL
