-- Hourly statistics of every numeric series.
WITH samples AS (
    SELECT remote_addr, context_id, metric_id, time_ms, max(metric_value) AS metric_value
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND context_id IS NOT NULL AND metric_id IS NOT NULL
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
)
SELECT remote_addr, context_id, metric_id, date_trunc('hour', epoch_ms(time_ms)) AS hour_start,
       count(*) AS sample_count, min(metric_value) AS min_value, max(metric_value) AS max_value,
       avg(metric_value) AS mean_value,
       arg_min(metric_value, time_ms) AS "first_value", arg_max(metric_value, time_ms) AS "last_value"
FROM samples
GROUP BY ALL
