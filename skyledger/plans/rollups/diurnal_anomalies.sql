SELECT *, max_temp - usual_temp AS departure
FROM (
    SELECT *, count(*) OVER same_time AS n_days, CASE WHEN n_days >= 3 THEN median(max_temp) OVER same_time END AS usual_temp
    FROM (SELECT id, hour_start, max(temp) AS max_temp FROM usable_readings GROUP BY ALL)
    WINDOW same_time AS (PARTITION BY id, hour(hour_start))
)
