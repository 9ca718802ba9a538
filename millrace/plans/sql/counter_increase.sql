-- Daily increases of cumulative counters; a fall is a reset to zero.
WITH readings AS (
    SELECT device_id, tag_name, time_ms, max(reading) AS reading
    FROM device_readings
    WHERE success AND device_id IS NOT NULL AND tag_name IS NOT NULL
      AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), steps AS (
    SELECT *, reading::HUGEINT - lag(reading) OVER w AS rise, time_ms - lag(time_ms) OVER w AS step_ms
    FROM readings
    WHERE ends_with(tag_name, '_total')
    WINDOW w AS (PARTITION BY device_id, tag_name ORDER BY time_ms)
)
SELECT device_id, tag_name, epoch_ms(time_ms)::DATE AS reading_day, count(*) AS step_count,
       count(*) FILTER (rise < 0) AS reset_count,
       TRY_CAST(sum(if(rise < 0, reading, rise)) AS BIGINT) AS total_increase,
       sum(if(rise < 0, reading, rise))::DOUBLE / (sum(step_ms) / 3600000) AS rate_per_hour
FROM steps
WHERE step_ms IS NOT NULL
GROUP BY ALL
