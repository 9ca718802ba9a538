"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts are grouped, and each group is represented as a vector of its fractions of the three totals. Groups are
placed largest first. Among the bins with enough byte capacity, each goes to the one that maximises the dot product of
its vector and the residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

The heuristic is sequential, so it is applied hierarchically. Each task packs a bounded hash partition (`lane`) of
groups into small bundles. These become the next level's items, until few enough remain to pack directly into shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, when, xxhash64

from millrace.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    row_identity,
    materialize,
    unique_column_name,
    word_count,
)
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.joins import join_lookup
from millrace.operators.ordered import Ordering, scan, sum_before

_WEIGHT_COLUMNS = ("n_bytes", "n_tokens", "n_rows")
_ITEMS_PER_BUNDLE = 16


@dataclass(frozen=True)
class PackingConfig:
    """Shard count and task sizes. Tasks pack about `lane_items` items; the last, up to `items_per_shard` per shard."""

    shards: int = 8
    lane_items: int = 8192
    items_per_shard: int = 1024


def pack_bins(weights: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign each row of `weights` (bytes in column 0) to a bin. If none fits, use the bin with the most free bytes."""
    fractions = weights / np.maximum(weights.sum(axis=0), 1)
    residual = np.full((n_bins, weights.shape[1]), 1 / n_bins)
    bin_ids = np.empty(len(weights), np.int64)
    for item in np.argsort(-fractions.sum(axis=1), kind="stable"):
        fits = residual[:, 0] >= fractions[item, 0]
        best_bin = (
            np.where(fits, residual @ fractions[item], -np.inf)
            if fits.any()
            else residual[:, 0]
        ).argmax()
        residual[best_bin] -= fractions[item]
        bin_ids[item] = best_bin
    return bin_ids


def plan_shards(docs: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Return each document's `size`, `text_crc32`, `shard` and `slot`, a contiguous zero-based index within the shard.

    The size is the text's UTF-8 byte length plus one; null text has size 1 and the checksum of an empty string.
    Identical texts share a shard unless their total size exceeds its capacity, in which case they are split because
    byte balance takes priority. Duplicate rows get consecutive slots. Input order and partitioning have no effect.
    """
    slots_sql = "explode(sequence(first_slot, first_slot + n_rows - 1)) AS slot"
    return _assign_distinct_rows(docs, config).selectExpr(
        *ROW_KEY, "size", "text_crc32", "shard", slots_sql
    )


def assign_shards(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return all documents with the `shard` and `slot` reported by `plan_shards`."""
    key = unique_column_name(docs)
    assignments = _assign_distinct_rows(docs, config).select(
        struct(*ROW_KEY).alias(key), "shard", col("first_slot").alias("slot")
    )
    joined = (
        docs.withColumn(key, row_identity())
        .drop("shard", "slot")
        .join(assignments.hint("merge"), key)
    )
    duplicate_index = row_number().over(Window.partitionBy(key).orderBy(key)) - 1
    return joined.withColumn("slot", col("slot") + duplicate_index).drop(key)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot across files."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _assign_distinct_rows(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Return each distinct row with its occurrence count, shard and first slot."""
    doc_stats = select_keyed_texts(docs).selectExpr(
        *ROW_KEY,
        "octet_length(text) + 1L AS size",
        "crc32(CAST(text AS BINARY)) AS text_crc32",
        f"{word_count('text')} AS n_tokens",
    )
    weight_exprs = {
        "n_bytes": "sum(size)",
        "n_tokens": "sum(n_tokens)",
        "n_rows": "count(*)",
    }
    distinct_rows = materialize(
        aggregate(doc_stats, [*ROW_KEY, "size", "text_crc32"], **weight_exprs)
    )

    # Safe to collect: there are fewer oversized groups than shards.
    (capacity,) = distinct_rows.selectExpr(
        f"coalesce(sum(n_bytes), 0) div {config.shards}"
    ).first()
    oversized = [
        row.item
        for row in _total(distinct_rows, "text_hash")
        .filter(f"n_bytes > {capacity}")
        .collect()
    ]
    item_key = when(col("text_hash").isin(oversized), xxhash64(*ROW_KEY)).otherwise(
        col("text_hash")
    )
    distinct_rows = distinct_rows.withColumn("item", item_key)

    items = materialize(_total(distinct_rows, "item"))
    assigned = join_lookup(
        distinct_rows, _pack_in_levels(items, items.count(), config), ["item"]
    )
    with_sort_key = materialize(
        with_columns(
            assigned, order=f"struct(xxhash64({', '.join(ROW_KEY)}) AS draw, doc_id)"
        )
    )
    return scan(
        with_sort_key,
        ["shard"],
        Ordering("order", "shiftright(order.draw, 52)"),
        first_slot=sum_before("n_rows"),
    )


def _total(df: DataFrame, item_column: str) -> DataFrame:
    return aggregate(
        df,
        [f"{item_column} AS item"],
        **{name: f"sum({name})" for name in _WEIGHT_COLUMNS},
    )


def _pack_in_levels(
    items: DataFrame, max_items: int, config: PackingConfig
) -> DataFrame:
    """Assign a `shard` to each item by recursive bin packing. `max_items` is an upper bound on the item count."""
    if max_items <= max(config.lane_items, config.items_per_shard * config.shards):
        return _pack_lanes(items, 1, config.shards).selectExpr(
            "item", "CAST(bin AS INT) AS shard"
        )
    n_partitions = math.ceil(max_items / config.lane_items)
    n_bundles = math.ceil(config.lane_items / _ITEMS_PER_BUNDLE)
    bundled = materialize(_pack_lanes(items, n_partitions, n_bundles))
    bundle_shards = _pack_in_levels(
        _total(bundled, "bin"), n_partitions * n_bundles, config
    ).withColumnRenamed("item", "bin")
    return bundled.join(bundle_shards, "bin").select("item", "shard")


def _pack_lanes(items: DataFrame, n_partitions: int, n_bins: int) -> DataFrame:
    """Hash-partition the items and pack each partition into its own `n_bins` bins."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        bin_ids = pack_bins(
            np.column_stack([partition[name] for name in _WEIGHT_COLUMNS]), n_bins
        )
        return partition.drop_columns("lane").append_column(
            "bin", pa.array(np.asarray(partition["lane"]) * n_bins + bin_ids)
        )

    schema = ", ".join(f"{name} BIGINT" for name in ("item", *_WEIGHT_COLUMNS, "bin"))
    return (
        with_columns(items, lane=f"pmod(xxhash64(item), {n_partitions})")
        .groupBy("lane")
        .applyInArrow(pack_partition, schema)
    )
