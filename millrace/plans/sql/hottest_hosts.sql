-- The three hosts with the highest processor temperature per rack and day.
WITH peaks AS (
    SELECT rack_label, epoch_ms(time_ms)::DATE AS sample_day, remote_addr, max(metric_value) AS peak_celsius,
           first(epoch_ms(time_ms) ORDER BY metric_value DESC, time_ms) AS peak_ts
    FROM flat_metrics
    WHERE metric_id = 'CoreCelsius' AND remote_addr IS NOT NULL AND rack_label IS NOT NULL
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
)
SELECT rack_label, sample_day,
       row_number() OVER (
           PARTITION BY rack_label, sample_day ORDER BY peak_celsius DESC, peak_ts, remote_addr
       )::INT AS heat_rank,
       remote_addr, peak_celsius, peak_ts
FROM peaks
QUALIFY heat_rank <= 3
