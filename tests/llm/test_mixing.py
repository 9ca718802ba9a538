"""Tests for source mixing: per-source targets, quota apportionment and block selection."""

import random
from collections import Counter

import pytest

from millrace.llm.mixing import (
    MixConfig,
    apply_mix,
    allocate_quotas,
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows, group_by_key, collect_dicts

MIX = MixConfig(budget=1.5, shard_words=4000)


def test_quotas_match_sequential_sainte_lague_allocation(spark):
    rng = random.Random(0)
    vote_rows = []
    expected = []
    for pool in range(40):
        votes = [
            rng.choice([0, 15, 15, 45, rng.randrange(1000)])
            for _ in range(rng.randrange(12))
        ] + [5]
        seats, quotas = rng.choice([0, 1, 7, 300]), [0] * len(votes)
        for _ in range(seats):
            quotas[
                max(
                    range(len(votes)),
                    key=lambda party: votes[party] / (2 * quotas[party] + 1),
                )
            ] += 1
        vote_rows += [(pool, party, count, seats) for party, count in enumerate(votes)]
        expected += [(pool, party, quota) for party, quota in enumerate(quotas)]
    quotas_df = allocate_quotas(
        spark.createDataFrame(
            vote_rows, "pool INT, party INT, votes BIGINT, seats BIGINT"
        )
    )
    assert_same_rows(quotas_df.select("pool", "party", "quota"), expected)


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def build_mix_plan(docs_df, config=MIX):
    sizes_df = compute_document_sizes(docs_df)
    return plan_mix(sizes_df, assign_round_robin_weights(sizes_df, (3, 1, 2)), config)


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(spark):
    sources = ["hot", "hot", "hot", "B", "b", "\U0001f600", "￿", None]
    rows = [
        *((n, generate_text(n, 20 + n % 90), sources[n % 8]) for n in range(400)),
        (500, "", "wordless"),
        *EDGE_CASE_ROWS,
    ]
    plan_rows = collect_dicts(build_mix_plan(documents(spark, rows)))
    assert Counter((row["doc_id"], row["size"]) for row in plan_rows) == Counter(
        (r[0], len(words(r[1]))) for r in rows
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in plan_rows)

    rows_by_source = group_by_key(plan_rows, lambda row: row["source"])
    source_sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        group = rows_by_source[source]
        assert all(
            row["source_size"] == source_sizes[source]
            and row["target"] == pytest.approx(target)
            for row in group
        )
        assert abs(
            sum(row["taken"] for row in group) - target
        ) <= MIX.block_words * len({r["shard"] for r in group})
    assert len({row["shard"] for row in rows_by_source["hot"]}) > 1
    assert_same_rows(
        build_mix_plan(documents(spark, rows[::-1], partitions=1)),
        [tuple(row.values()) for row in plan_rows],
    )


def test_mixed_corpus_matches_plan(spark):
    rows = [(n, generate_text(n, 50), "abc"[n % 3]) for n in range(30)]
    docs_df = documents(spark, [*rows, rows[0], (40, None, "a")])
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 2.0), ("absent", 9.0)], "source STRING, weight DOUBLE"
    )
    plan_df = plan_mix(
        compute_document_sizes(docs_df),
        weights_df,
        MixConfig(budget=0.8, block_words=1),
    ).cache()

    exact_rows, whole_doc_rows = (
        collect_dicts(apply_mix(docs_df, plan_df, whole_documents=keep_whole))
        for keep_whole in (False, True)
    )
    word_counts = Counter(
        row["source"] for row in exact_rows for _ in words(row["text"])
    )
    assert word_counts == {"a": 886, "b": 354}
    assert Counter(row["source"] for row in whole_doc_rows) == {"a": 18, "b": 7}
    assert all(
        row["text"] == generate_text(row["doc_id"], 50) and list(row) == docs_df.columns
        for row in whole_doc_rows
    )
    assert all(
        row[name] == name
        for row in exact_rows + whole_doc_rows
        for name in CONFLICTING_COLUMNS
    )


def test_empty_input_returns_empty_plan(spark):
    assert build_mix_plan(documents(spark, [])).isEmpty()
