-- Every event of the point stream, with its size and digest.
SELECT segment_id, event_offset, ingest_ts,
       octet_length(payload) AS byte_count, sha256(payload) AS payload_sha256
FROM point_stream e
