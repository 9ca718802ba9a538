"""Lookup and as-of joins that avoid row fan-out and handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.functions.times import floor_to_interval
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.ordered import TIME_BLOCK_MS, Ordering, last_before, scan
from millrace.session import reliable_checkpoint

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# A broadcast as-of join compares each row with every change for its key, so histories must be short.
MAX_BROADCAST_CHANGES_PER_KEY = 64

_ROW_BYTES_SQL = "octet_length(to_json(struct(*)))"


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise a lookup table that is expected to be small, and add a broadcast hint if it fits in `max_bytes`.

    Adaptive query execution (AQE) would also detect this, but only after shuffling the other side of the join.
    """
    lookup = reliable_checkpoint(lookup)
    (size_bytes,) = lookup.selectExpr(f"coalesce(sum({_ROW_BYTES_SQL}), 0)").first()
    return broadcast(lookup) if size_bytes <= max_bytes else lookup


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup table of any size with one row per key.

    AQE broadcasts the lookup if its runtime size allows, and otherwise splits the skewed partitions of `rows`.
    Skew join optimisation requires both sides to come directly from a shuffle, so the lookup is rebalanced
    to prevent it from reusing the partitioning of an upstream aggregation.
    """
    rows.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def join_as_of(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add to each row the `value` of its key's latest change at or before the timestamp `time`.

    Timestamp ties resolve to the greatest value, with nulls ranked lowest. Null keys and timestamps never match.
    If `changes` is small enough it is broadcast, which avoids shuffling `rows`.
    """
    changes = changes.selectExpr(*keys, time, f"struct({value}) AS change").dropna(
        subset=[*keys, time]
    )
    history_stats = aggregate(
        changes, keys, length="count(*)", size=f"sum({_ROW_BYTES_SQL})"
    )
    (exceeds_broadcast_limits,) = history_stats.selectExpr(
        f"max(length) > {MAX_BROADCAST_CHANGES_PER_KEY} OR sum(size) > {MAX_BROADCAST_BYTES}"
    ).first()
    join_fn = (
        _join_as_of_forward_fill if exceeds_broadcast_limits else _join_as_of_broadcast
    )
    return with_columns(
        join_fn(rows, changes, keys, time), **{value: f"change.{value}"}
    ).drop("change")


def _join_as_of_broadcast(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    intervals = aggregate(changes, [*keys, time], change="max(change)").selectExpr(
        *(f"{key} AS _{key}" for key in keys),
        f"{time} AS _from",
        f"lead({time}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {time}) AS _until",
        "change",
    )
    conditions = [
        *(f"{key} = _{key}" for key in keys),
        f"{time} >= _from",
        f"(_until IS NULL OR {time} < _until)",
    ]
    return rows.join(
        broadcast(intervals), expr(" AND ".join(conditions)), "left"
    ).select(*rows.columns, "change")


def _join_as_of_forward_fill(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Forward-fill changes over both sides' distinct timestamps, to avoid joining each row to a full history."""
    join_keys = [*keys, time]
    timeline = aggregate(
        union_all([rows.select(*join_keys).dropna(), changes]),
        join_keys,
        change="max(change)",
    )
    by_time = Ordering(time, floor_to_interval(f"unix_millis({time})", TIME_BLOCK_MS))
    filled = scan(timeline, keys, by_time, earlier=last_before("change"))
    return join_lookup(
        rows,
        filled.selectExpr(*join_keys, "coalesce(change, earlier) AS change"),
        join_keys,
        "left",
    )
