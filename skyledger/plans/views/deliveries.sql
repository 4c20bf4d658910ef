-- Each archived delivery once, with its times in UTC.
SELECT DISTINCT *, make_timestamp(datetime::BIGINT * 1000000) AS measured_at,
    make_timestamp(epoch_us(arrived_at)) AS arrived_utc, floor(epoch(arrived_at))::BIGINT - datetime AS delay
FROM readings
