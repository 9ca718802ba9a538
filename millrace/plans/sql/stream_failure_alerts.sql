-- Sliding hours in which more than half of a device's six or more reads failed.
WITH attempts AS (
    SELECT device_id, tag_name, time_ms, bool_or(success) AS success
    FROM device_readings
    WHERE device_id IS NOT NULL AND tag_name IS NOT NULL AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), windowed AS (
    SELECT *, (time_ms // 900000 - unnest([0, 1, 2, 3])) * 900000 AS start_ms FROM attempts
)
SELECT device_id, epoch_ms(start_ms) AS window_start, count(*) AS attempt_count,
       count(*) FILTER (NOT success) AS failed_count
FROM windowed
GROUP BY device_id, start_ms
HAVING attempt_count >= 6 AND failed_count * 2 > attempt_count
