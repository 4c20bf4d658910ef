SELECT id, count(*) AS n_windows, sum(n_named)::BIGINT AS n_rows_named, sum(n_as_written)::BIGINT AS n_rows_as_written,
    count(*) FILTER (gap > 0) AS n_windows_differing, max(gap) AS max_gap
FROM (
    SELECT id, count(DISTINCT (lon, lat)) AS n_named, count(DISTINCT (lon, temp_max)) AS n_as_written,
        abs(max(temp_max)::BIGINT - max(temp)) AS gap
    FROM topic_readings, range(2) AS steps(k)
    GROUP BY id, datetime::BIGINT - k
)
GROUP BY id
