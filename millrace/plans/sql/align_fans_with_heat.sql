-- Each fan sample with its host's latest processor temperature of the five minutes before.
WITH samples AS (
    SELECT remote_addr, context_id, metric_id, time_ms, max(metric_value) AS metric_value
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND context_id IS NOT NULL AND metric_id IS NOT NULL
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), heat AS (
    SELECT remote_addr, time_ms, max(metric_value) AS celsius
    FROM samples
    WHERE metric_id = 'CoreCelsius'
    GROUP BY ALL
), fans AS (
    FROM samples WHERE metric_id = 'FanRpm'
)
SELECT f.remote_addr, context_id, epoch_ms(f.time_ms) AS sample_ts, metric_value AS fan_rpm,
       CASE WHEN f.time_ms - h.time_ms <= 300000 THEN epoch_ms(h.time_ms) END AS heat_ts,
       CASE WHEN f.time_ms - h.time_ms <= 300000 THEN celsius END AS core_celsius
FROM fans f ASOF LEFT JOIN heat h ON f.remote_addr = h.remote_addr AND f.time_ms >= h.time_ms
