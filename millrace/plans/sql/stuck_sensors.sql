-- Runs of ten or more equal readings.
WITH readings AS (
    SELECT device_id, tag_name, time_ms, max(reading) AS reading
    FROM device_readings
    WHERE success AND device_id IS NOT NULL AND tag_name IS NOT NULL
      AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), numbered AS (
    SELECT *, max(time_ms) OVER (PARTITION BY device_id, tag_name) AS last_ms,
           row_number() OVER (PARTITION BY device_id, tag_name ORDER BY time_ms)
           - row_number() OVER (PARTITION BY device_id, tag_name, reading ORDER BY time_ms) AS run
    FROM readings
)
SELECT device_id, tag_name, epoch_ms(min(time_ms)) AS start_ts, epoch_ms(max(time_ms)) AS end_ts, reading,
       count(*) AS reading_count, bool_or(time_ms = last_ms) AS ongoing
FROM numbered
GROUP BY device_id, tag_name, reading, run
HAVING count(*) >= 10
