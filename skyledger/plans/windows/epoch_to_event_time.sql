SELECT reading_id, datetime, make_timestamp(datetime::BIGINT * 1000000) AS measured_at FROM readings
