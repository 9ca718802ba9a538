"""Tests for the Jaccard similarity join and its R-tree, checked against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from millrace.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_similar_documents,
)
from millrace.llm.rtree import CountTree
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    apply_random_edits,
    lower,
    generate_text,
    words,
)
from tests.support import assert_same_rows, column


def test_rtree_returns_exactly_the_pairs_meeting_similarity_bound():
    points = np.random.default_rng(0).integers(0, 6, (600, 4))
    points, indices = points[np.argsort(points.sum(axis=1))], np.arange(600)
    candidates = CountTree(points).candidates(
        indices, indices + 1, np.full(600, 590), Fraction(4, 5)
    )
    min_sums, max_sums = (
        ufunc(points[:, None], points[:590]).sum(axis=2)
        for ufunc in (np.minimum, np.maximum)
    )
    assert set(zip(*candidates)) == set(
        zip(*np.triu(5 * min_sums >= 4 * max_sums, 1).nonzero())
    )


def compute_expected_links(rows, join):
    def extract_shingles(text):
        tokens = words(lower(text))
        starts = range(max(len(tokens) - join.shingle_words + 1, bool(tokens)))
        return {tuple(tokens[start : start + join.shingle_words]) for start in starts}

    doc_ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1]) for row in rows]
    component_ids, link_counts = list(doc_ids), [0] * len(rows)
    for i, j in combinations(
        [
            index
            for index in range(len(rows))
            if shingle_sets[index] and doc_ids[index] is not None
        ],
        2,
    ):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if 100 * intersection_size >= join.min_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(zip(doc_ids, map(len, shingle_sets), component_ids, link_counts))


def make_near_duplicate_rows():
    chain_tokens = generate_text(3, 400).split()
    texts = [
        *(apply_random_edits(generate_text(1, 150), n, n % 6) for n in range(90)),
        *(
            apply_random_edits(generate_text(size, size), n, 1 + size // 45)
            for size in range(20, 700, 23)
            for n in range(3)
        ),
        *(" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 6)),
        *(generate_text(4, size) for size in range(1, 50)),
        *(
            f"{generate_text(5, 100)} {generate_text(500 + n, 8 + n)}"
            for n in range(20)
        ),
        generate_text(1, 150).upper(),
        "É",
        "é",
    ]
    return [((53 * n) % 401, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 85),
        JaccardJoin(slice_shingles=4000, dimensions=16),
        JaccardJoin(2, 40),
    ],
    ids=["whole blocks", "sliced blocks", "low threshold"],
)
def test_links_and_components_match_brute_force(spark, join):
    report_df = cluster_similar_documents(
        documents(spark, make_near_duplicate_rows()), join
    )
    assert_same_rows(
        report_df.select("doc_id", "n_shingles", "component_id", "n_links"),
        compute_expected_links(make_near_duplicate_rows(), join),
    )


def test_clusters_many_near_duplicates_without_pairwise_comparison(spark):
    texts = [f"{generate_text(1, 60)} own{n}" for n in range(40_000)] + [
        f"{generate_text(1, 60)} {generate_text(2, 13)}"
    ]
    report_df = cluster_similar_documents(documents(spark, enumerate(texts)))
    assert_same_rows(
        report_df.groupBy("component_id", "n_links").count(), [(0, 40_000, 40_001)]
    )


def test_deduplication_keeps_lowest_id_per_cluster(spark):
    text = generate_text(1, 200)
    docs_df = documents(
        spark,
        [
            (5, text),
            (3, apply_random_edits(text, 1, 1)),
            (4, text),
            (6, generate_text(2, 200)),
            (7, None),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert column(deduplicated_df, "doc_id") == [3, 6, 7, 8]
    assert_columns_preserved(deduplicated_df, docs_df)


def test_empty_input_returns_empty_report(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()
