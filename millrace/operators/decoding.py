"""Decode payload bytes into text and parsed JSON.

Parsing uses Spark's VARIANT type because, unlike `from_json`, it is strict, preserves each value's type
and needs no schema. Duplicate keys resolve to the last value. Events that exceed that parser's limits
use a slower fallback, so that valid JSON is never reported as malformed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.json_text import sanitize_json, is_object_start
from millrace.functions.large_json import (
    MAX_PARSED_BYTES,
    SAFE_BYTES,
    may_exceed_safe_depth,
    parse_large_json,
)
from millrace.functions.text import is_utf8, let, decode_utf8
from millrace.operators.frames import aggregate, compute_once, with_columns
from millrace.schemas import POSITION_KEY

# The last two columns of every validating decoder. The payload is retained only for rejected events.
REJECTION_COLUMNS = (
    "reason",
    "CASE WHEN reason IS NOT NULL THEN payload END AS payload",
)

# JSON text that contains a parsed event's top-level keys and scalars and is safe to reparse.
OUTLINE_SQL = "coalesce(large.outline, text)"

# Per-row overhead for the position, timestamp and validation result, even when there is no payload.
_ROW_BYTES = 32


def partition_for_decoding(
    events: DataFrame,
    max_task_bytes: int,
    rebalance: bool = False,
    partition_stats: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Partition events so that each decoding task handles at most about `max_task_bytes`.

    Decoded events can be many times the size of their compressed files, and a row group cannot be split, so
    partition sizes are measured in an extra pass without parsing. Pass `partition_stats`, the event count and
    payload bytes per partition, to skip it. If every partition fits, there is no shuffle unless `rebalance` is set.
    """
    if partition_stats is None:
        event_sizes = events.selectExpr(
            "spark_partition_id() AS task", "coalesce(octet_length(payload), 0) AS size"
        )
        partition_stats = (
            aggregate(event_sizes, ["task"], count="count(*)", size="sum(size)")
            .drop("task")
            .collect()
        )
    partition_sizes = [
        count * _ROW_BYTES + payload_bytes
        for count, payload_bytes in partition_stats
        if count
    ]
    if not partition_sizes or (
        max(partition_sizes) <= max_task_bytes and not rebalance
    ):
        return events
    cores = events.sparkSession.sparkContext.defaultParallelism
    return events.repartition(
        cores * math.ceil(sum(partition_sizes) / (cores * max_task_bytes))
    )


def decode_text(events: DataFrame) -> DataFrame:
    """Decode each payload as text and flag those where invalid UTF-8 was replaced."""
    return events.selectExpr(
        *POSITION_KEY,
        "ingest_ts",
        f"{decode_utf8('payload')} AS event_text",
        f"NOT {is_utf8('payload')} AS repaired",
        "bigint(octet_length(payload)) AS byte_count",
    )


def parse_first_value(events: DataFrame) -> DataFrame:
    """Add the payload's `text` and its first JSON value, `root`, which is null if malformed.

    Trailing content is ignored. `large` holds the result of `parse_large_json` if the fallback was used.
    """
    parsed = with_columns(
        _with_text(events),
        root=f"if({may_exceed_safe_depth('text')}, NULL, try_parse_json({sanitize_json('text')}))",
    )
    return _with_large_json_fallback(
        parsed,
        f"octet_length(text) > {SAFE_BYTES} OR NOT {is_object_start('text')}",
        sole=False,
    )


def parse_sole_value(events: DataFrame, *, condition: str = "true") -> DataFrame:
    """Parse like `parse_first_value`, but also set `root` to null if non-whitespace content follows the value.

    Spark stops reading after the first value, so the text is wrapped in an array with its own hash appended
    as a sentinel. The sentinel is parsed as the second element only if there is no trailing content.
    Events that fail `condition`, which may reference `text`, are not parsed.
    """
    pair_sql = (
        f"try_parse_json(concat('[', {sanitize_json('text')}, ',', string(seal), ']'))"
    )
    with_sentinel = compute_once(
        with_columns(_with_text(events), seal="xxhash64(text)"),
        pair=f"if({condition} AND NOT {may_exceed_safe_depth('text')}, {pair_sql}, NULL)",
    )
    root_sql = "CASE WHEN try_variant_get(pair, '$[1]', 'BIGINT') = seal THEN variant_get(pair, '$[0]') END"
    parsed = with_columns(with_sentinel, root=root_sql).drop("seal", "pair")
    return _with_large_json_fallback(
        parsed, f"octet_length(text) > {SAFE_BYTES} AND {condition}", sole=True
    )


def parse_failure_reason_sql(reason: str) -> str:
    """Build SQL explaining a null `root`: 'too_large' if the payload may not fit a VARIANT, otherwise `reason`."""
    return f"if(octet_length(payload) > {MAX_PARSED_BYTES}, 'too_large', '{reason}')"


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows of a decoder's output that have no rejection `reason`."""
    return validated.filter("reason IS NULL").drop("reason", "payload")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows as the original events with their rejection `reason`."""
    return validated.filter("reason IS NOT NULL").select(
        *POSITION_KEY, "ingest_ts", "payload", "reason"
    )


def _with_text(events: DataFrame) -> DataFrame:
    events.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_columns(events, text=decode_utf8("payload"))


def _with_large_json_fallback(
    parsed: DataFrame, may_be_valid: str, sole: bool
) -> DataFrame:
    fallback_sql = let(
        parse_large_json("whole", sole=sole), whole=sanitize_json("text")
    )
    with_fallback = with_columns(
        parsed, slowly=f"if(root IS NULL AND ({may_be_valid}), {fallback_sql}, NULL)"
    )
    renamed = with_fallback.withColumnRenamed("root", "quickly")
    return compute_once(
        renamed, root="coalesce(quickly, slowly.root)", large="slowly"
    ).drop("quickly", "slowly")
