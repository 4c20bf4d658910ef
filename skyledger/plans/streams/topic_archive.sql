SELECT make_timestamp(datetime::BIGINT * 1000000)::DATE AS reading_date, id, count(*) AS n_readings,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime, sum(temp)::BIGINT AS sum_temp
FROM topic_readings
GROUP BY ALL
