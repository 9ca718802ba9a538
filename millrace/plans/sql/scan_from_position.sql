-- The events of the point stream from the cut 'launch' on.
SELECT segment_id, event_offset, ingest_ts,
       octet_length(payload) AS byte_count, sha256(payload) AS payload_sha256
FROM point_stream e
WHERE NOT EXISTS (
    FROM stream_cuts c
    WHERE stream_name = 'point_stream' AND cut_name = 'launch'
      AND c.segment_id = e.segment_id AND e.event_offset < cut_offset
)
