-- Timed samples as rows of the metric table.
SELECT epoch_ms(time_ms) AS "time", remote_addr,
       CASE WHEN abs(metric_value) < 1e-10 THEN 0
            WHEN abs(metric_value) < 1e29 THEN TRY_CAST(metric_value::VARCHAR AS DECIMAL(38, 9)) END AS "value",
       metric_id, rack_label, context_id, report_id AS id
FROM flat_metrics
WHERE time_ms > 0 AND time_ms < 253402300800000
