-- The archive with 0 for every null field.
SELECT reading_id, coalesce(COLUMNS('^(lon|lat|temp|pressure|humidity|temp_min|temp_max|id|datetime)$'), 0) AS '\1'
FROM readings
