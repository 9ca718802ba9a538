-- Each device's stretches of readings without a pause of over an hour.
WITH moments AS (
    SELECT device_id, time_ms, count(*) AS row_count, count(*) FILTER (NOT success) AS failed_count,
           time_ms - lag(time_ms) OVER (PARTITION BY device_id ORDER BY time_ms) AS pause_ms
    FROM device_readings
    WHERE device_id IS NOT NULL AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY device_id, time_ms
), numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 3600000) OVER (PARTITION BY device_id ORDER BY time_ms) AS run
    FROM moments
)
SELECT device_id, epoch_ms(min(time_ms)) AS start_ts, epoch_ms(max(time_ms)) AS end_ts,
       sum(row_count)::BIGINT AS row_count, sum(failed_count)::BIGINT AS failed_count
FROM numbered
GROUP BY device_id, run
