-- Each running fan's speed as a least-squares line in processor temperature.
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
), pairs AS (
    SELECT f.remote_addr, context_id, metric_value AS rpm, celsius
    FROM fans f ASOF JOIN heat h ON f.remote_addr = h.remote_addr AND f.time_ms >= h.time_ms
    WHERE f.time_ms - h.time_ms <= 300000 AND metric_value > 0
), fits AS (
    SELECT remote_addr, context_id, count(*) AS pair_count,
           regr_slope(rpm, celsius) AS slope, regr_intercept(rpm, celsius) AS intercept
    FROM pairs
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT celsius) >= 2
)
SELECT remote_addr, context_id, pair_count, slope, intercept,
       sqrt(avg(pow(rpm - intercept - slope * celsius, 2))) AS rmse
FROM fits JOIN pairs USING (remote_addr, context_id)
GROUP BY ALL
