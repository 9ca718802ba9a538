-- Gaps of over two hours in each host's samples, up to 2025-04-02 at midnight UTC.
WITH signs AS (
    SELECT remote_addr, time_ms, lead(time_ms) OVER (PARTITION BY remote_addr ORDER BY time_ms) AS next_ms
    FROM flat_metrics
    WHERE remote_addr IS NOT NULL AND time_ms BETWEEN 946684800000 AND 1743552000000
)
SELECT remote_addr, epoch_ms(time_ms) AS last_seen_ts, epoch_ms(next_ms) AS back_ts,
       coalesce(next_ms, 1743552000000) - time_ms AS silent_ms
FROM signs
WHERE silent_ms > 2 * 3600000
