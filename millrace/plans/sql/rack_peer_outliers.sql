-- Hosts whose hourly peak intake temperature is five degrees above their rack's median.
WITH peaks AS (
    SELECT rack_label, date_trunc('hour', epoch_ms(time_ms)) AS hour_start, remote_addr,
           max(metric_value) AS peak_celsius
    FROM flat_metrics
    WHERE metric_id = 'IntakeCelsius' AND remote_addr IS NOT NULL AND rack_label IS NOT NULL
      AND isfinite(metric_value) AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
)
SELECT *, median(peak_celsius) OVER rack AS rack_median, count(*) OVER rack AS host_count
FROM peaks
WINDOW rack AS (PARTITION BY rack_label, hour_start)
QUALIFY host_count >= 3 AND round(peak_celsius - rack_median, 6) >= 5
