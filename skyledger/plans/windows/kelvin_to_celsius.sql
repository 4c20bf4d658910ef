SELECT reading_id, temp, TRY_CAST(temp::BIGINT - 273 AS INTEGER) AS celsius FROM readings
