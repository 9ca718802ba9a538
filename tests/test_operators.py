"""Test the relational operators against single-task reference implementations and under data skew."""

import random
from datetime import timedelta

import numpy as np
import pytest

from millrace.operators import ordered
from millrace.operators.components import connected_components
from millrace.operators.frames import aggregate, repartition_small_input
from millrace.operators.groups import split_by_size
from millrace.operators.joins import join_as_of, join_lookup, broadcast_if_small
from millrace.operators.ranks import percentiles
from tests.support import START, assert_same_rows, column, get_final_plan, group_by_key

ORDERED_WINDOW = "PARTITION BY key ORDER BY place"
PRECEDING_ROWS_WINDOW = (
    f"{ORDERED_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

parametrize_orderings = pytest.mark.parametrize(
    "ordering",
    [
        ordered.Ordering("place", "place"),
        ordered.Ordering("place", "place div 20"),
        ordered.Ordering("place"),
    ],
    ids=["single rows", "fixed width", "sampled"],
)


@pytest.fixture(autouse=True)
def many_tasks(settings):
    """Disable AQE partition coalescing so small test data spans multiple partitions, as large data would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows = [
        (key, position, rng.choice([None, -2, 1, 5]), rng.choices("ab", [9, 1])[0])
        for key, length in {"hot": 400, "short": 30, "single": 1}.items()
        for position in rng.sample(range(1000), length)
    ]
    return spark.createDataFrame(
        rows, "key STRING, place BIGINT, number BIGINT, state STRING"
    ).cache()


@parametrize_orderings
def test_scan_matches_window_functions(series, ordering):
    actual_df = ordered.scan(
        series,
        ["key"],
        ordering,
        earlier=ordered.last_before("number"),
        later=ordered.next_value("place"),
        highest=ordered.max_before("number"),
        subtotal=ordered.sum_before("number"),
        total=ordered.series_sum("number"),
    )
    expected_df = series.selectExpr(
        "*",
        f"last(number, true) OVER ({PRECEDING_ROWS_WINDOW})",
        f"lead(place) OVER ({ORDERED_WINDOW})",
        f"max(number) OVER ({PRECEDING_ROWS_WINDOW})",
        f"coalesce(sum(number) OVER ({PRECEDING_ROWS_WINDOW}), 0)",
        "sum(number) OVER (PARTITION BY key)",
    )
    assert_same_rows(actual_df, expected_df)


@parametrize_orderings
def test_with_previous_matches_lag(series, ordering):
    expected_df = series.selectExpr(
        "*",
        *(
            f"lag({name}) OVER ({ORDERED_WINDOW})"
            for name in ("place", "number", "state")
        ),
    )
    assert_same_rows(ordered.with_previous(series, ["key"], ordering), expected_df)


@parametrize_orderings
def test_consecutive_runs_span_block_boundaries(series, ordering):
    run_id_expr = f"row_number() OVER ({ORDERED_WINDOW}) - row_number() OVER (PARTITION BY key, state ORDER BY place) AS run"
    islands_df = aggregate(
        series.selectExpr("*", run_id_expr),
        ["key", "state", "run"],
        place="min(place)",
        last="max(place)",
        n="count(*)",
    )
    expected_df = islands_df.selectExpr(
        "key",
        "place",
        "state",
        "last",
        "n",
        f"lag(state) OVER ({ORDERED_WINDOW})",
        f"lead(place) OVER ({ORDERED_WINDOW})",
    )
    assert_same_rows(
        ordered.find_consecutive_runs(series, ["key"], ordering, "state"), expected_df
    )


def test_merges_spans_that_overlap_or_are_within_max_gap(spark):
    spans = [
        ("a", 0, 100, 1),
        ("a", 20, 25, 1),
        ("a", 110, 110, 1),
        ("a", 121, 130, 1),
        ("b", 115, 115, 1),
    ]
    spans_df = spark.createDataFrame(
        spans, "key STRING, start_ms BIGINT, end_ms BIGINT, n BIGINT"
    )
    assert_same_rows(
        ordered.merge_spans(spans_df, ["key"], 10, ["n"]),
        [("a", 0, 110, 3), ("a", 121, 130, 1), ("b", 115, 115, 1)],
    )


def test_percentiles_are_exact_for_values_in_a_narrow_range(spark):
    rng = random.Random(5)
    rows = [("narrow", 50 + rng.random() / 1e6) for _ in range(2000)]
    rows += [("ties", float(rng.randrange(3))) for _ in range(100)] + [("single", -1.0)]
    actual_df = percentiles(
        spark.createDataFrame(rows, "key STRING, x DOUBLE"),
        ["key"],
        "x",
        a=0,
        b=50,
        c=99,
        d=100,
    )
    expected = [
        (
            key,
            len(group),
            *np.percentile([x for _, x in group], [0, 50, 99, 100]).tolist(),
        )
        for key, group in group_by_key(rows, lambda row: row[0]).items()
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-14)


@pytest.mark.parametrize("later_changes", [0, 200])
def test_as_of_join_matches_latest_change_and_preserves_all_rows(
    spark, settings, later_changes
):
    def day(offset):
        return START + timedelta(days=offset)

    changes = [
        ("a", day(1), "x"),
        ("a", day(1), "y"),
        ("a", day(1), None),
        ("a", day(40), None),
        (None, day(0), "z"),
    ]
    changes += [("a", day(100 + offset), "later") for offset in range(later_changes)]
    expected = [
        ("a", day(0), None),
        ("a", day(1), "y"),
        ("a", day(39), "y"),
        ("a", day(39), "y"),
    ]
    expected += [
        ("a", day(41), None),
        ("b", day(2), None),
        (None, day(2), None),
        ("a", None, None),
    ]
    changes, expected = (
        spark.createDataFrame(rows, "key STRING, at TIMESTAMP, label STRING")
        for rows in (changes, expected)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = join_as_of(expected.drop("label"), changes, ["key"], "at", "label")
    assert_same_rows(joined_df, expected)
    assert ("Broadcast" in get_final_plan(joined_df)) is (later_changes == 0)


def test_non_broadcast_lookup_join_splits_skewed_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = join_lookup(
        skewed_df, aggregate(skewed_df, ["key"], n="count(*)"), ["key"]
    )
    assert "skew=true" in get_final_plan(
        aggregate(joined_df, ["key"], text="max(text)", n="max(n)").filter("n > 1")
    )


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, settings, max_bytes, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = join_lookup(
        spark.range(1000), broadcast_if_small(spark.range(50), max_bytes), ["id"]
    )
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) is broadcast


def test_split_by_size_separates_large_groups(series):
    small_df, large_df = split_by_size(series, ["key"], 30)
    assert (set(column(small_df, "key")), set(column(large_df, "key"))) == (
        {"short", "single"},
        {"hot"},
    )
    assert split_by_size(series, ["key"], 400)[1] is None


def test_connected_components_resolves_long_chains_across_partitions(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(11)
    nodes = [f"{node_id:04}" for node_id in rng.sample(range(10_000), 400)]
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    rng.shuffle(edges)
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "node STRING, peer STRING")),
        [
            (node, min(component))
            for component in (chain, star, ring)
            for node in component
            if node != min(component)
        ],
    )


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    df = spark.range(0, 100, numPartitions=16)
    assert repartition_small_input(df, ["id"]) is df
    assert (
        repartition_small_input(df.coalesce(1), ["id"]).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
