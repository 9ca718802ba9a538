-- Samples over four deviations from their series' previous 24 hours.
WITH samples AS (
    SELECT remote_addr, context_id, metric_id, time_ms, max(metric_value) AS metric_value
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND context_id IS NOT NULL AND metric_id IS NOT NULL
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), baselines AS (
    SELECT remote_addr, context_id, metric_id, epoch_ms(time_ms) AS sample_ts, metric_value,
           count(*) OVER w AS baseline_count, avg(metric_value) OVER w AS baseline_mean,
           stddev_samp(metric_value) OVER w AS baseline_stddev
    FROM samples
    WINDOW w AS (
        PARTITION BY remote_addr, context_id, metric_id ORDER BY time_ms
        RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING
    )
    QUALIFY baseline_count >= 12 AND min(metric_value) OVER w < max(metric_value) OVER w
)
SELECT *, (metric_value - baseline_mean) / baseline_stddev AS z_score
FROM baselines
WHERE round(abs(z_score), 6) > 4
