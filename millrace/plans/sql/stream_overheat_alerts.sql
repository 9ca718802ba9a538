-- Alerts that open at 80 degrees and close at 72.
WITH samples AS (
    SELECT remote_addr, context_id, metric_id, time_ms, max(metric_value) AS metric_value
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND context_id IS NOT NULL AND metric_id = 'CoreCelsius'
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), states AS (
    SELECT *, lead(time_ms) OVER w AS next_ms, row_number() OVER w AS place,
           last_value(CASE WHEN metric_value >= 80 THEN true WHEN metric_value <= 72 THEN false END
                      IGNORE NULLS) OVER w AS alerting
    FROM samples
    WINDOW w AS (PARTITION BY remote_addr, context_id ORDER BY time_ms)
), numbered AS (
    SELECT *, place - row_number() OVER (PARTITION BY remote_addr, context_id ORDER BY time_ms) AS run
    FROM states
    WHERE alerting
)
SELECT remote_addr, context_id, epoch_ms(min(time_ms)) AS opened_ts,
       epoch_ms(last(next_ms ORDER BY time_ms)) AS closed_ts,
       max(metric_value) AS peak_celsius, count(*) AS sample_count
FROM numbered
GROUP BY remote_addr, context_id, run
