"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re

import pytest

from millrace.llm.decontamination import (
    OverlapRule,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    lower,
    generate_text,
)
from tests.support import assert_same_rows, column

BENCHMARK_ITEMS = [
    (10, generate_text(1, 30)),
    (9, generate_text(1, 14)),
    (9, generate_text(1, 14)),
    (2, "Short, ITEM!"),
    (3, "été"),
    (None, generate_text(5, 13)),
    (6, None),
    (7, "?!"),
    *((100 + length, generate_text(13, length)) for length in range(1, 13)),
]
ROWS = [
    (
        1,
        f"{generate_text(11, 20)} {generate_text(1, 30).upper().replace(' ', ', ')}. {generate_text(12, 20)}",
    ),
    (2, f"{generate_text(1, 12)} other"),
    (3, f"{generate_text(1, 13)} {generate_text(14, 247)}"),
    (4, f"{generate_text(1, 13)} {generate_text(14, 248)}"),
    (6, generate_text(13, 9)),
    (5, "  A short-item here, and a SHORT item"),
    (5, "  A short-item here, and a SHORT item"),
    (None, generate_text(5, 13)),
    (7, "short"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id BIGINT, text STRING")


def compute_expected_report(text):
    def tokenize(value):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", lower(value))

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(tokens))
            if tuple(tokens[start : start + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        len(tokens),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(hashes_per_scan=12)])
def test_report_matches_brute_force_ngram_search(spark, benchmark, rule):
    report_df = find_contamination(
        documents(spark, ROWS + EDGE_CASE_ROWS), benchmark, rule
    )
    expected = [
        (row[0], *compute_expected_report(row[1])) for row in ROWS + EDGE_CASE_ROWS
    ]
    assert_same_rows(
        report_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs_df = documents(spark, [*ROWS, (8, None)])
    assert column(drop_contaminated(docs_df, benchmark), "doc_id") == [2, 4, 7, 8]
    cleaned_df = remove_benchmark_spans(docs_df, benchmark)
    text_by_id = dict(cleaned_df.select("doc_id", "text").collect())
    assert text_by_id[1] == f"{generate_text(11, 20)} {generate_text(12, 20)}"
    assert (text_by_id[2], text_by_id[5], text_by_id[None], text_by_id[8]) == (
        ROWS[1][1],
        "  A here, and a ",
        "",
        None,
    )
    assert_columns_preserved(cleaned_df, docs_df)


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert column(
        find_contamination(documents(spark, ROWS), benchmark.limit(0)), "n_hit"
    ) == [0] * len(ROWS)
