-- The newest value of every series, and its age on 2025-04-02 at midnight UTC.
WITH known AS (
    SELECT remote_addr, context_id, metric_id, time_ms, non_numeric_value,
           CASE WHEN isfinite(metric_value) THEN metric_value END AS finite_value
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND context_id IS NOT NULL AND metric_id IS NOT NULL
      AND time_ms BETWEEN 946684800000 AND 4102444799999
)
SELECT remote_addr, context_id, metric_id, epoch_ms(time_ms) AS sample_ts, finite_value AS metric_value,
       non_numeric_value, 1743552000000 - time_ms AS age_ms
FROM known
WHERE finite_value IS NOT NULL OR non_numeric_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY remote_addr, context_id, metric_id
    ORDER BY time_ms DESC, finite_value DESC NULLS LAST, non_numeric_value DESC NULLS LAST
) = 1
