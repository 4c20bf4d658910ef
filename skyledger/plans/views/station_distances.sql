-- All ordered pairs of located stations, each station with itself too, by the haversine formula.
WITH located AS (SELECT * FROM stations WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)
SELECT a.station_id, b.station_id AS neighbour_id, round(2 * 6371000 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))))::BIGINT AS distance_m
FROM located a, located b
