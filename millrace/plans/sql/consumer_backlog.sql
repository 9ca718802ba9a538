-- What lies at or after each saved cut.
WITH all_events AS (
    SELECT 'point_stream' AS stream_name, * FROM point_stream
    UNION ALL SELECT 'reading_stream', * FROM reading_stream
    UNION ALL SELECT 'document_stream', * FROM document_stream
    UNION ALL SELECT 'report_stream', * FROM report_stream
), cut_names AS (
    SELECT DISTINCT stream_name, cut_name
    FROM stream_cuts
    WHERE stream_name IN ('point_stream', 'reading_stream', 'document_stream', 'report_stream')
), pending AS (
    FROM cut_names
    JOIN all_events USING (stream_name)
    LEFT JOIN stream_cuts USING (stream_name, cut_name, segment_id)
    WHERE cut_offset IS NULL OR event_offset >= cut_offset
)
SELECT stream_name, cut_name, count(event_offset) AS pending_events,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS pending_bytes,
       count(DISTINCT segment_id) AS pending_segments, min(ingest_ts) AS oldest_pending_ts
FROM cut_names LEFT JOIN pending USING (stream_name, cut_name)
GROUP BY ALL
