-- One row per state of each power-supply slot.
WITH reported AS (
    SELECT remote_addr, context_id, epoch_ms(time_ms) AS valid_from,
           max(non_numeric_value) FILTER (metric_id = 'Serial') AS serial_number,
           max(non_numeric_value) FILTER (metric_id = 'ModelName') AS model_name,
           max(non_numeric_value) FILTER (metric_id = 'Firmware') AS firmware
    FROM flat_metrics
    WHERE metric_id IN ('Serial', 'ModelName', 'Firmware') AND remote_addr IS NOT NULL
      AND context_id IS NOT NULL AND non_numeric_value IS NOT NULL
      AND time_ms BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), states AS (
    SELECT remote_addr, context_id, valid_from,
           [last_value(serial_number IGNORE NULLS) OVER so_far, last_value(model_name IGNORE NULLS) OVER so_far,
            last_value(firmware IGNORE NULLS) OVER so_far] AS parts
    FROM reported
    WINDOW so_far AS (PARTITION BY remote_addr, context_id ORDER BY valid_from)
), changes AS (
    FROM states
    QUALIFY parts IS DISTINCT FROM lag(parts) OVER (PARTITION BY remote_addr, context_id ORDER BY valid_from)
)
SELECT remote_addr, context_id, (row_number() OVER w)::INT AS version_number, valid_from,
       lead(valid_from) OVER w AS valid_to,
       parts[1] AS serial_number, parts[2] AS model_name, parts[3] AS firmware
FROM changes
WINDOW w AS (PARTITION BY remote_addr, context_id ORDER BY valid_from)
