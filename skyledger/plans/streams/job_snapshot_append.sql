SELECT batch_date, id AS idcity, TRY_CAST(max(temp)::BIGINT - 273 AS INTEGER) AS maxtemp,
    TRY_CAST(min(temp)::BIGINT - 273 AS INTEGER) AS mintemp,
    avg(humidity)::FLOAT AS avghumed, avg(pressure)::FLOAT AS avgpres,
    make_timestamp((datetime::BIGINT - k) * 1000000) AS start_window
FROM topic_readings, range(2) AS steps(k),
    (SELECT DISTINCT make_timestamp(epoch_us(arrived_at))::DATE AS batch_date FROM avro_messages)
WHERE arrival_date <= batch_date
GROUP BY batch_date, id, lon, lat, start_window
