-- The readings in the Avro topic, with their UTC date of arrival and the epoch second of their half hour.
SELECT * EXCLUDE (is_valid), make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
    floor(epoch(arrived_at))::BIGINT AS arrival_second, floor(datetime / 1800)::BIGINT * 1800 AS half_hour
FROM decoded_avro
WHERE is_valid
