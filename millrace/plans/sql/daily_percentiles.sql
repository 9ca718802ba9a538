-- Exact daily percentiles of each metric.
WITH samples AS (
    SELECT remote_addr, context_id, metric_id, time_ms, max(metric_value) AS metric_value
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND context_id IS NOT NULL AND metric_id IS NOT NULL
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
)
SELECT metric_id, epoch_ms(time_ms)::DATE AS sample_day, count(*) AS sample_count,
       quantile_cont(metric_value, 0.5) AS p50, quantile_cont(metric_value, 0.95) AS p95,
       quantile_cont(metric_value, 0.99) AS p99
FROM samples
GROUP BY ALL
