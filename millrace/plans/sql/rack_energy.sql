-- Energy per rack and day; an output holds until the next sample, if that is within two hours.
WITH samples AS (
    SELECT remote_addr, context_id, metric_id, time_ms, max(metric_value) AS metric_value,
           coalesce(max(rack_label), '') AS rack_label
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND context_id IS NOT NULL AND metric_id = 'OutputWatts'
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), intervals AS (
    SELECT *, lead(time_ms) OVER (PARTITION BY remote_addr, context_id ORDER BY time_ms) AS next_ms,
           (time_ms // 86400000 + 1) * 86400000 AS midnight_ms
    FROM samples
    QUALIFY next_ms - time_ms <= 2 * 3600000
), pieces AS (
    SELECT *, time_ms AS from_ms, least(next_ms, midnight_ms) AS to_ms FROM intervals
    UNION ALL
    SELECT *, midnight_ms, next_ms FROM intervals WHERE next_ms > midnight_ms
)
SELECT rack_label, epoch_ms(from_ms)::DATE AS energy_day,
       sum(metric_value * (to_ms - from_ms)) / 3600000 / 1000 AS energy_kwh,
       sum(to_ms - from_ms) / 3600000 AS supply_hours, count(DISTINCT remote_addr) AS host_count
FROM pieces
GROUP BY ALL
