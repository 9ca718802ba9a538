"""Tests for PII detection and redaction: regex base spans, the label model and classifier-detected spans.

All names, numbers and addresses here are synthetic test data.
"""

import random
import re

import numpy as np
import pytest

from millrace.llm.pii import LabelModel, find_pii
from millrace.llm.spans import redact
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, column, collect_dicts


def plain_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(float(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"@.- +(7\U0001f600",
        "a@b.c",
        "_x",
        "1.2",
        "0255",
        "256",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        f"{'0' * 5000}1.2.3.4",
        "9" * 5000,
        "١.٢.٣.٤",
        "+1 (017) 555-7713",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = [
        (
            row["doc_id"],
            [
                (span["kind"], span["start"], span["end"])
                for span in row["spans"]
                if span["is_base"]
            ],
        )
        for row in collect_dicts(find_pii(documents(spark, rows)))
    ]
    assert_same_rows(actual, [(row[0], plain_base_spans(row[1])) for row in rows])


def test_long_character_runs_do_not_cause_excessive_backtracking(spark):
    text = f"{'9' * 300_000} 10.0.0.1 {'x' * 300_000} a@example.org"
    (row,) = collect_dicts(find_pii(documents(spark, [(1, text)])))
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "a@example.org",
        "10.0.0.1",
    ]


def test_em_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.65, 0.55, 0.9])
    true_labels = np.where(rng.random(30_000) < 0.3, 1, -1)[:, None]
    votes = np.where(
        rng.random((30_000, 6)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((30_000, 6)) < 0.7)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(np.zeros(len(vote_patterns), int), vote_patterns, counts)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.priors[0] == pytest.approx(0.3, abs=0.02)


def test_classifier_detects_pii_without_false_positives(spark):
    rng = random.Random(1)

    def generate_cases():
        phone_number = f"{rng.randrange(200, 999)}-555-{rng.randrange(100, 199):04}"
        date = f"19{rng.randrange(40, 99)}-0{rng.randrange(1, 9)}-1{rng.randrange(9)}"
        return [
            ("call", phone_number, "phone"),
            ("write to", f"user{rng.randrange(99)} [at] example [dot] com", "email"),
            ("ssn", f"{rng.randrange(100, 600)}-45-6789", "ssn"),
            ("account", "GB82 WEST 1234 5698 7654 32", "iban"),
            ("born on", date, "birth_date"),
            ("lives at", f"{rng.randrange(1, 9)} Maple Street", "address"),
            (
                "met",
                f"{rng.choice(['Mary', 'Luis', 'Wei'])} {rng.choice(['Smith', 'Weber', 'Khan'])}",
                "name",
            ),
            ("published", date, None),
            ("in", rng.choice(["New York", "General Motors", "Blue Mountain"]), None),
            ("version", f"{rng.randrange(300, 900)}.1.2.3000", None),
            ("order", str(rng.randrange(10**8, 10**9)), None),
        ]

    cases = [case for _ in range(40) for case in generate_cases()]
    texts = [f"and so {context} {value} as it goes" for context, value, _ in cases]
    for row in collect_dicts(find_pii(documents(spark, enumerate(texts)))):
        _, value, kind = cases[row["doc_id"]]
        actual = [
            (span["kind"], texts[row["doc_id"]][span["start"] : span["end"]])
            for span in row["spans"]
        ]
        assert actual == ([(kind, value)] if kind else [])


def test_redaction_masks_overlapping_spans_once(spark):
    text = "\U0001f600 x@10.0.0.1 and a@example.org"
    docs_df = documents(
        spark, [(1, text), (1, text), (2, generate_text(2, 5)), (3, None)]
    )
    redacted_df = redact(docs_df, find_pii(docs_df), mask="#")
    expected = [(1, "\U0001f600 # and #")] * 2 + [(2, generate_text(2, 5)), (3, None)]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert_columns_preserved(redacted_df, docs_df)


def test_handles_no_candidates_and_empty_input(spark):
    assert column(find_pii(documents(spark, [(1, "plain"), (2, None)])), "spans") == [
        [],
        [],
    ]
    assert find_pii(documents(spark, [])).isEmpty()
