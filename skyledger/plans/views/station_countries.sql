-- The listed stations that have a country.
SELECT station_id, translate(trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
FROM stations
WHERE trim(country, ' ') <> ''
