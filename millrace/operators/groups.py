"""Per-group operations for data with skewed group sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.text import identifier
from millrace.operators.frames import aggregate
from millrace.operators.joins import join_lookup, broadcast_if_small

# Maximum rows of a single group held in memory at once: a few megabytes of numeric data.
MAX_GROUP_ROWS = 200_000


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by `order`. Uses partial aggregation before the shuffle."""
    value_columns = [column for column in rows.columns if column not in {*keys, *order}]
    fields = ", ".join(map(identifier, [*order, *value_columns]))
    return aggregate(rows, keys, last=f"max(struct({fields}))").select(*keys, "last.*")


def split_by_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the groups that fit in one task from those that need a distributed algorithm.

    Returns the rows of groups with at most `max_rows` rows, and the rows of oversized groups (None if there are none).
    Counting costs one extra pass over `rows`, with a minimal shuffle.
    """
    group_sizes = aggregate(rows, keys, group_size="count(*)")
    oversized_keys = broadcast_if_small(
        group_sizes.filter(f"group_size > {max_rows}").select(*keys)
    )
    if oversized_keys.isEmpty():
        return rows, None
    return join_lookup(rows, oversized_keys, keys, "left_anti"), join_lookup(
        rows, oversized_keys, keys, "left_semi"
    )
