-- Runs of equal health per component.
WITH samples AS (
    SELECT remote_addr, context_id, time_ms, min(non_numeric_value) AS health
    FROM flat_metrics
    WHERE metric_id = 'Health' AND remote_addr IS NOT NULL AND context_id IS NOT NULL
      AND non_numeric_value IS NOT NULL AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY remote_addr, context_id ORDER BY time_ms)
              - row_number() OVER (PARTITION BY remote_addr, context_id, health ORDER BY time_ms) AS run
    FROM samples
), episodes AS (
    SELECT remote_addr, context_id, health, run, epoch_ms(min(time_ms)) AS start_ts, count(*) AS sample_count
    FROM numbered
    GROUP BY ALL
)
SELECT remote_addr, context_id, start_ts, lead(start_ts) OVER w AS end_ts, health,
       lag(health) OVER w AS previous_health, sample_count
FROM episodes
WINDOW w AS (PARTITION BY remote_addr, context_id ORDER BY start_ts)
