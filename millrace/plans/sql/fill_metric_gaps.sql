-- Every series on a 30-minute grid, except within gaps of over three hours.
WITH samples AS (
    SELECT remote_addr, context_id, metric_id, time_ms, max(metric_value) AS metric_value
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND context_id IS NOT NULL AND metric_id IS NOT NULL
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), pairs AS (
    SELECT *, lead(time_ms) OVER w AS next_ms, lead(metric_value) OVER w AS next_value
    FROM samples
    WINDOW w AS (PARTITION BY remote_addr, context_id, metric_id ORDER BY time_ms)
), gaps AS (
    SELECT *, unnest(range(time_ms // 1800000 * 1800000 + 1800000, next_ms, 1800000)) AS grid_ms
    FROM pairs
    WHERE next_ms - time_ms <= 3 * 3600000
)
SELECT remote_addr, context_id, metric_id, epoch_ms(time_ms) AS grid_ts, true AS observed,
       metric_value AS carried_value, metric_value AS interpolated_value
FROM samples
WHERE time_ms % 1800000 = 0
UNION ALL
SELECT remote_addr, context_id, metric_id, epoch_ms(grid_ms), false, metric_value,
       metric_value + (next_value - metric_value) * ((grid_ms - time_ms) / (next_ms - time_ms))
FROM gaps
