-- The metric rows from 2025-03-29 12:00 up to 2025-03-31 00:00 UTC, with their day.
SELECT epoch_ms(time_ms) AS "time", remote_addr,
       CASE WHEN abs(metric_value) < 1e-10 THEN 0
            WHEN abs(metric_value) < 1e29 THEN TRY_CAST(metric_value::VARCHAR AS DECIMAL(38, 9)) END AS "value",
       metric_id, rack_label, context_id, report_id AS id, epoch_ms(time_ms)::DATE AS "day"
FROM flat_metrics
WHERE time_ms >= 1743249600000 AND time_ms < 1743379200000
