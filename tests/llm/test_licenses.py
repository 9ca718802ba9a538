"""Tests for license detection, with banded alignment checked against the full Smith-Waterman matrix."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.license_templates import COMMON_LICENSES, Template
from millrace.llm.licenses import align, scan_licenses, winnow
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_dicts

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_finds_optimal_local_alignment(template, text):
    score_matrix = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal_score = score_matrix[i, j] + (2 if template[i] == text[j] else -1)
        score_matrix[i + 1, j + 1] = max(
            0, diagonal_score, score_matrix[i, j + 1] - 1, score_matrix[i + 1, j] - 1
        )
    ((score, *_),) = align(
        np.array(template),
        np.array(text),
        np.array([0]),
        np.array([[0, len(text)]]),
        12,
    )
    assert score == score_matrix.max()


def test_winnowing_keeps_a_fingerprint_in_every_window():
    fingerprint_positions = winnow(np.random.default_rng(0).integers(0, 2**62, 1000), 4)
    assert (
        np.diff([-1, *fingerprint_positions, 1000]).max() <= 4
        and len(fingerprint_positions) < 450
    )


def collect_license_matches(spark, texts, **options):
    report_rows = collect_dicts(
        scan_licenses(documents(spark, enumerate(texts)), **options)
    )
    return [
        row["matches"] for row in sorted(report_rows, key=lambda row: row["doc_id"])
    ]


def test_each_template_matches_only_its_own_license_with_exact_offsets(spark):
    prefix = f"\U0001f600 été {generate_text(1, 30)}\n"
    matches_per_doc = collect_license_matches(
        spark,
        [
            f"{prefix}{template.text.upper()}\n{generate_text(2, 9)}"
            for template in COMMON_LICENSES
        ],
    )
    for template, matches in zip(COMMON_LICENSES, matches_per_doc):
        end = len(prefix) + len(template.text.rstrip("./"))
        assert matches == [
            {
                "license": template.license,
                "coverage": 1.0,
                "start": len(prefix),
                "end": end,
            }
        ]


def test_edits_reduce_coverage_and_fragments_do_not_match(spark):
    mit_text = COMMON_LICENSES[0].text
    texts = [
        apply_random_edits(mit_text, 3, 12),
        mit_text[:150],
        "Released under the BSD License.",
        "All rights",
        "reserved",
    ]
    (edited_match,), *fragment_matches = collect_license_matches(spark, texts)
    assert edited_match["license"] == "MIT" and 0.7 < edited_match["coverage"] < 1
    assert fragment_matches == [[]] * 4


def test_finds_all_notices_in_long_text(spark):
    text = f"{generate_text(1, 200_000)} {'All rights reserved. ' * 3} Licensed under CC BY-NC 4.0."
    (matches,) = collect_license_matches(spark, [text])
    assert [match["license"] for match in matches] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 3 + ["CC-BY-NC-4.0"]


def test_accepts_custom_templates_and_rejects_short_ones(spark):
    ((match,),) = collect_license_matches(
        spark,
        ["x for internal use only"],
        templates=[Template("own", "For internal use only")],
    )
    assert (match["license"], match["start"]) == ("own", 2)
    with pytest.raises(ValueError, match="needs from 3"):
        collect_license_matches(spark, [], templates=[Template("own", "Too short")])


def test_edge_case_rows_and_empty_input_have_no_matches(spark):
    assert [
        row["matches"]
        for row in collect_dicts(scan_licenses(documents(spark, EDGE_CASE_ROWS)))
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert (
        collect_license_matches(spark, [None]) == [[]]
        and collect_license_matches(spark, []) == []
    )
