"""Stream monitoring: segment offset bounds, load, backlog and sequence gaps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from millrace.functions.text import is_one_of, literal
from millrace.functions.times import utc_date, utc_hour
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.joins import join_lookup, broadcast_if_small
from millrace.operators.ordered import Ordering, with_previous
from millrace.schemas import POSITION_KEY
from millrace.session import reliable_checkpoint

_SEGMENT_KEY = ["stream_name", "segment_id"]


def compute_segment_bounds(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the head offset, tail offset and data volume of each segment in the given streams."""
    return aggregate(
        _get_event_sizes(streams),
        _SEGMENT_KEY,
        head_offset="min(event_offset)",
        tail_offset="max(event_offset) + 1",
        event_count="count(*)",
        payload_bytes="sum(byte_count)",
        first_ingest_ts="min(ingest_ts)",
        last_ingest_ts="max(ingest_ts)",
    )


def compute_hourly_segment_load(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each segment's hourly throughput and its ratio to the mean of the stream's active segments.

    A consistently high `load_factor` indicates a hot segment that needs splitting or is flooded by a producer.
    """
    hourly_df = aggregate(
        _get_event_sizes(streams),
        [*_SEGMENT_KEY, f"{utc_hour('unix_millis(ingest_ts)')} AS hour_start"],
        event_count="count(*)",
        payload_bytes="sum(byte_count)",
    )
    return with_columns(
        hourly_df,
        kib_per_second="payload_bytes / 1024 / 3600",
        load_factor="try_divide(payload_bytes, avg(payload_bytes) OVER (PARTITION BY stream_name, hour_start))",
    )


def compute_midnight_cuts(events_df: DataFrame) -> DataFrame:
    """For each segment and each day with events, return the minimum offset ingested since the start of that day.

    If the segment has no such events, the cut is its tail offset and `at_tail` is true. The list of days is
    bounded by the calendar, so it is passed to each segment as a scalar subquery.
    """
    daily_df = aggregate(
        events_df,
        ["segment_id", f"{utc_date('unix_millis(ingest_ts)')} AS cut_day"],
        first_offset="min(event_offset)",
        last_offset="max(event_offset)",
    )
    daily_df = reliable_checkpoint(daily_df)
    all_days = daily_df.agg(collect_set("cut_day")).scalar()
    tail_offsets_df = aggregate(
        daily_df, ["segment_id"], tail_offset="max(last_offset) + 1"
    )
    segment_days_df = tail_offsets_df.withColumn("cut_day", explode(all_days)).join(
        daily_df, ["segment_id", "cut_day"], "left"
    )
    min_offsets_df = with_columns(
        segment_days_df,
        first_offset="min(first_offset) OVER (PARTITION BY segment_id ORDER BY cut_day DESC)",
    )
    return min_offsets_df.selectExpr(
        "cut_day",
        "segment_id",
        "coalesce(first_offset, tail_offset) AS cut_offset",
        "first_offset IS NULL AS at_tail",
    )


def to_saved_cuts(cuts_df: DataFrame, stream_name: str) -> DataFrame:
    """Convert the output of `compute_midnight_cuts` to the saved cut schema, naming each cut after its date."""
    return cuts_df.selectExpr(
        f"{literal(stream_name)} AS stream_name",
        "string(cut_day) AS cut_name",
        "segment_id",
        "cut_offset",
    )


def compute_backlog(
    streams: Mapping[str, DataFrame], saved_cuts_df: DataFrame
) -> DataFrame:
    """Compute the backlog at or after each saved cut of the given streams.

    Events are pre-aggregated by offset range between adjacent cuts of their segment, so each is counted
    once regardless of the number of cuts. Only those aggregates are joined to the individual cuts.
    """
    cuts_df = saved_cuts_df.filter(is_one_of("stream_name", streams))
    cut_offsets_df = broadcast_if_small(
        aggregate(cuts_df, _SEGMENT_KEY, marks="collect_set(cut_offset)")
    )
    range_totals_df = aggregate(
        join_lookup(_get_event_sizes(streams), cut_offsets_df, _SEGMENT_KEY, "left"),
        [
            *_SEGMENT_KEY,
            "array_max(filter(marks, mark -> mark <= event_offset)) AS from_offset",
        ],
        event_count="count(*)",
        byte_count="sum(byte_count)",
        oldest_ts="min(ingest_ts)",
    )
    cut_key = ["stream_name", "cut_name"]
    cut_ranges_df = (
        cuts_df.select(*cut_key).distinct().join(range_totals_df, "stream_name", "left")
    )
    cut_ranges_df = with_columns(
        cut_ranges_df.join(cuts_df, [*cut_key, "segment_id"], "left"),
        pending="cut_offset IS NULL OR from_offset >= cut_offset",
    )
    return aggregate(
        cut_ranges_df,
        cut_key,
        pending_events="coalesce(sum(event_count) FILTER (WHERE pending), 0)",
        pending_bytes="coalesce(sum(byte_count) FILTER (WHERE pending), 0)",
        pending_segments="count(DISTINCT CASE WHEN pending THEN segment_id END)",
        oldest_pending_ts="min(oldest_ts) FILTER (WHERE pending)",
    )


def find_sequence_gaps(reports_df: DataFrame) -> DataFrame:
    """Return the ranges of sequence numbers missing between each host's parsed reports."""
    valid_df = reports_df.filter("remote_addr IS NOT NULL AND report_sequence >= 0")
    sequence_numbers_df = valid_df.selectExpr(
        "remote_addr", "report_sequence AS number"
    ).distinct()
    lagged_df = with_previous(sequence_numbers_df, ["remote_addr"], Ordering("number"))
    return lagged_df.filter("number - previous_number > 1").selectExpr(
        "remote_addr",
        "previous_number + 1 AS first_missing",
        "number - 1 AS last_missing",
        "number - previous_number - 1 AS missing_count",
    )


def _get_event_sizes(streams: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        events_df.selectExpr(
            f"{literal(name)} AS stream_name",
            *POSITION_KEY,
            "ingest_ts",
            "coalesce(octet_length(payload), 0) AS byte_count",
        )
        for name, events_df in streams.items()
    )
