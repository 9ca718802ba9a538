-- What each segment received per hour, beside the mean of its stream's active segments.
WITH all_events AS (
    SELECT 'point_stream' AS stream_name, * FROM point_stream
    UNION ALL SELECT 'reading_stream', * FROM reading_stream
    UNION ALL SELECT 'document_stream', * FROM document_stream
    UNION ALL SELECT 'report_stream', * FROM report_stream
), hours AS (
    SELECT stream_name, segment_id, date_trunc('hour', make_timestamp(epoch_us(ingest_ts))) AS hour_start,
           count(*) AS event_count, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM all_events
    GROUP BY ALL
)
SELECT *, payload_bytes / 1024 / 3600 AS kib_per_second,
       payload_bytes / nullif(avg(payload_bytes) OVER (PARTITION BY stream_name, hour_start), 0) AS load_factor
FROM hours
