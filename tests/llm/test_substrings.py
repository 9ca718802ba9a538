"""Test the FM-index and substring deduplication against brute-force reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import offsets
from millrace.llm.fm_index import FMIndex
from millrace.llm.substrings import RepeatSearchConfig, remove_repeats
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_dicts

PASSAGES = st.lists(
    st.tuples(st.text("123", min_size=1, max_size=40), st.integers(0, 5)),
    min_size=1,
    max_size=6,
)


def passages_to_arrays(passages):
    texts, owners = zip(*passages)
    return (
        np.array(list("".join(texts)), int),
        offsets(np.array(list(map(len, texts)))),
        np.array(owners),
    )


@settings(deadline=None, database=None)
@given(PASSAGES, PASSAGES)
def test_matching_statistics_returns_longest_matches_from_lower_owner_ids(
    indexed, queries
):
    def longest_match_length(suffix, owner):
        earlier_text = " ".join(
            text for text, indexed_owner in indexed if indexed_owner < owner
        )
        return max(
            length
            for length in range(len(suffix) + 1)
            if suffix[:length] in earlier_text
        )

    expected = [
        longest_match_length(text[pos:], owner)
        for text, owner in queries
        for pos in range(len(text))
    ]
    assert (
        FMIndex(*passages_to_arrays(indexed), 3)
        .matching_statistics(*passages_to_arrays(queries))
        .tolist()
        == expected
    )


def compute_expected_removals(rows, window):
    def get_ngrams(doc_id, text):
        tokens = words(text) if doc_id is not None else []
        return [
            (pos, " ".join(tokens[pos : pos + window]))
            for pos in range(len(tokens) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for _, ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text, *_ in rows:
        removed = {
            pos + i
            for pos, ngram in get_ngrams(doc_id, text)
            if min_doc_ids[ngram] < doc_id
            for i in range(window)
        }
        yield doc_id, len(removed), [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]


def make_duplicate_passage_rows():
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 3000)
    texts = [
        *(
            f"{generate_text(100 + n, n)} {shared_text} {generate_text(200 + n, 30)}"
            for n in range(40)
        ),
        *(apply_random_edits(long_text, n, 12) for n in range(6)),
        *(
            f"x{n} {generate_text(3, length)} y{n}"
            for n, length in enumerate((49, 50, 51, 49, 51))
        ),
        f"{generate_text(4, 70)} {generate_text(4, 70)}",
        *("echo " * length for length in (49, 120, 700)),
    ]
    return [((37 * n) % 101, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS


def make_overlapping_duplicate_rows():
    """Build duplicates at several offsets, whose first occurrences share an ID and overlap an earlier document."""
    prefix = generate_text(5, 70)
    suffix = generate_text(6, 330)
    duplicates = [
        (10 + n, f"{generate_text(7, n % 3)} {prefix} {suffix}") for n in range(400)
    ]
    return [
        (1, f"{prefix} {generate_text(8, 20)}"),
        (10, f"x {prefix} {suffix}"),
        *duplicates,
        *duplicates[:2],
    ]


@pytest.mark.parametrize(
    ("rows", "search"),
    [
        (make_duplicate_passage_rows(), RepeatSearchConfig()),
        (
            make_duplicate_passage_rows(),
            RepeatSearchConfig(max_holders=3, shard_words=5000),
        ),
        (
            [(n, generate_text(n, 90, 3)) for n in range(60)],
            RepeatSearchConfig(window=8, anchor_words=5, max_holders=20),
        ),
        (make_overlapping_duplicate_rows(), RepeatSearchConfig()),
    ],
    ids=["defaults", "crowded", "three words", "copies"],
)
def test_remove_repeats_matches_brute_force_ngram_lookup(spark, rows, search):
    deduplicated_rows = collect_dicts(remove_repeats(documents(spark, rows), search))
    actual = [
        (row["doc_id"], row["n_removed"], words(row["text"]))
        for row in deduplicated_rows
    ]
    assert_same_rows(actual, list(compute_expected_removals(rows, search.window)))
    assert all(
        row[name] == name for row in deduplicated_rows for name in CONFLICTING_COLUMNS
    )


def test_remove_repeats_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\ta  b\nc y\n\nz "), (3, None)])
    deduplicated_df = remove_repeats(docs_df, RepeatSearchConfig(window=3)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated_df, [(1, "a b c"), (2, " x\ty\n\nz "), (3, None)])


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
