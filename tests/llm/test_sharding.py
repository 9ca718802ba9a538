"""Tests for shard bin packing: load balancing, co-location of duplicates and slot assignment."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm.sharding import (
    PackingConfig,
    assign_shards,
    pack_bins,
    plan_shards,
    write_shards,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows, group_by_key, collect_dicts


def test_assigns_item_to_bin_with_best_matching_residual_capacity():
    bins = pack_bins(np.array([[10, 9, 1], [10, 1, 9], [10, 9, 1], [10, 1, 9]]), 2)
    assert bins[0] != bins[2] and bins[1] != bins[3]


def compute_shard_skew(plan_rows, load_fn) -> float:
    shard_loads = [
        sum(map(load_fn, rows))
        for rows in group_by_key(plan_rows, lambda row: row["shard"]).values()
    ]
    assert len(shard_loads) == 8
    return max(shard_loads) / min(shard_loads) - 1


def assert_contiguous_slots(plan_rows):
    for rows in group_by_key(plan_rows, lambda row: row["shard"]).values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(), PackingConfig(lane_items=1024, items_per_shard=64)],
    ids=["flat", "levels"],
)
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark, packing):
    rng = random.Random(0)
    texts = [
        f"{n} " + ("x" * rng.randrange(1, 12) + " ") * int(rng.lognormvariate(3, 1))
        for n in range(6000)
    ]
    texts += texts[:300] * 2
    plan_rows = collect_dicts(plan_shards(documents(spark, enumerate(texts)), packing))
    assert compute_shard_skew(plan_rows, lambda row: row["size"]) < 0.03
    assert (
        compute_shard_skew(plan_rows, lambda row: len(words(texts[row["doc_id"]])))
        < 0.1
    )
    assert compute_shard_skew(plan_rows, lambda row: 1) < 0.1
    assert len({(texts[row["doc_id"]], row["shard"]) for row in plan_rows}) == 6000
    assert_contiguous_slots(plan_rows)
    reversed_input_plan_df = plan_shards(
        documents(spark, list(enumerate(texts))[::-1], partitions=1), packing
    )
    assert_same_rows(reversed_input_plan_df, [tuple(row.values()) for row in plan_rows])


@pytest.mark.parametrize(
    "hot_text", [generate_text(0, 40), None], ids=["large", "null"]
)
def test_balances_bytes_when_one_third_of_rows_are_duplicates(spark, hot_text):
    plan_rows = collect_dicts(
        plan_shards(
            documents(
                spark,
                [(n, generate_text(n, 40) if n % 3 else hot_text) for n in range(1500)],
            )
        )
    )
    assert compute_shard_skew(plan_rows, lambda row: row["size"]) < 0.03


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "'replaced' AS shard")
    plan_rows = collect_dicts(plan_shards(docs_df, PackingConfig(shards=3)))
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded_docs
    ]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in plan_rows], expected
    )
    assert_contiguous_slots(plan_rows)

    write_shards(
        assign_shards(docs_df, PackingConfig(shards=3)), str(tmp_path / "shards")
    )
    written_rows = []
    for shard, shard_plan in group_by_key(plan_rows, lambda row: row["shard"]).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [(row["slot"], row["doc_id"]) for row in rows] == sorted(
            (r["slot"], r["doc_id"]) for r in shard_plan
        )
        written_rows += rows
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in written_rows
    ) == Counter(EDGE_CASE_ROWS)
    assert all(
        row[name] == name for row in written_rows for name in CONFLICTING_COLUMNS
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_shards(documents(spark, [])).isEmpty()
