-- For each day and segment, the least offset ingested since that day began.
WITH dated AS (
    SELECT segment_id, event_offset, make_timestamp(epoch_us(ingest_ts))::DATE AS ingest_day FROM point_stream
), grid AS (
    SELECT segment_id, max(event_offset) + 1 AS tail_offset,
           unnest((SELECT list(DISTINCT ingest_day) FROM dated)) AS cut_day
    FROM dated
    GROUP BY segment_id
)
SELECT cut_day, g.segment_id, coalesce(min(event_offset), tail_offset) AS cut_offset,
       min(event_offset) IS NULL AS at_tail
FROM grid g LEFT JOIN dated d ON g.segment_id = d.segment_id AND ingest_day >= cut_day
GROUP BY cut_day, g.segment_id, tail_offset
