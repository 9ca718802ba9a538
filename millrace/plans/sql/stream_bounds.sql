-- The head, tail and volume of every segment.
WITH all_events AS (
    SELECT 'point_stream' AS stream_name, * FROM point_stream
    UNION ALL SELECT 'reading_stream', * FROM reading_stream
    UNION ALL SELECT 'document_stream', * FROM document_stream
    UNION ALL SELECT 'report_stream', * FROM report_stream
)
SELECT stream_name, segment_id, min(event_offset) AS head_offset, max(event_offset) + 1 AS tail_offset,
       count(*) AS event_count, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM all_events
GROUP BY ALL
