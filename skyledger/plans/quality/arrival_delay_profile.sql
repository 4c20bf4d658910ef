SELECT hour_start, count(*) AS n_readings, min(delay) FILTER (100 * up_to >= 50 * n) AS p50_s,
    min(delay) FILTER (100 * up_to >= 95 * n) AS p95_s, min(delay) FILTER (100 * up_to >= 99 * n) AS p99_s,
    max(delay) AS max_s, count(*) FILTER (newest_before > datetime) AS n_out_of_order
FROM (
    SELECT *, count(*) OVER (PARTITION BY hour_start ORDER BY delay) AS up_to, count(*) OVER (PARTITION BY hour_start) AS n,
        max(datetime) FILTER (delay >= -60) OVER (
            PARTITION BY id ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM (SELECT *, date_trunc('hour', arrived_utc) AS hour_start FROM deliveries WHERE id <> 0 AND datetime <> 0)
)
GROUP BY ALL
