"""Tests for credential format inference and for secret detection by regex and by learned format.

All credentials here are synthetic: they are random or obviously fake.
"""

import math
import random
import re
import string

import pytest

from millrace.llm.automata import infer_automaton
from millrace.llm.credentials import find_secrets, learn_formats
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_dicts

ALPHANUMERIC = string.ascii_letters + string.digits


def make_fake_credential(rng, prefix, alphabet, length):
    return prefix + "".join(rng.choices(alphabet, k=length))


def plain_base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_preserves_prefix_and_generalises_random_suffix():
    rng = random.Random(0)
    automaton = infer_automaton(
        [make_fake_credential(rng, "demo_", ALPHANUMERIC, 30) for _ in range(500)]
    )
    assert len(automaton.moves) <= 10
    for transitions, end_log_prob in zip(automaton.moves, automaton.endings):
        assert sum(
            math.exp(log_prob) for _, log_prob in transitions.values()
        ) + math.exp(end_log_prob) == pytest.approx(1)
    same_prefix_scores = [
        automaton.log_likelihood(make_fake_credential(rng, "demo_", ALPHANUMERIC, 30))
        for _ in range(100)
    ]
    other_prefix_scores = [
        automaton.log_likelihood(make_fake_credential(rng, prefix, ALPHANUMERIC, 30))
        for prefix in ("fast_", "DEMO_", "demo-")
    ]
    assert min(same_prefix_scores) > max(other_prefix_scores) + 10


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        "=",
        ": ",
        " ",
        "'",
        "AKIA",
        "FAKE0000",
        "0123456789abcdef",
        "\U0001f600",
    ]
    rows = [
        *enumerate("".join(rng.choices(fragments, k=40)) for _ in range(400)),
        (500, "f" * 100_000),
        *EDGE_CASE_ROWS,
    ]
    actual = [
        (
            row["doc_id"],
            [
                (span["kind"], span["start"], span["end"])
                for span in row["spans"]
                if span["is_base"]
            ],
        )
        for row in collect_dicts(find_secrets(documents(spark, rows)))
    ]
    assert_same_rows(actual, [(row[0], plain_base_spans(row[1])) for row in rows])


def test_learned_formats_detect_bare_secrets_and_ignore_long_words(spark):
    rng = random.Random(2)
    benign_text = "the internationalisation of state-of-the-art tools at example.org/documentation 1234567890123456789012"
    assignment_texts = [
        f"{benign_text} token = {make_fake_credential(rng, 'demo_', ALPHANUMERIC, 24)}"
        for _ in range(100)
    ]
    assignment_texts += [
        f"{benign_text} password: {make_fake_credential(rng, 'correcthorse', string.digits, 2)}"
        for _ in range(20)
    ]
    bare_secrets = [
        ("assign", make_fake_credential(rng, "demo_", ALPHANUMERIC, 24))
        for _ in range(20)
    ]
    bare_secrets += [
        (
            "vault",
            make_fake_credential(rng, "VX-", string.ascii_uppercase + "234567", 20),
        )
        for _ in range(20)
    ]
    texts = [
        f"{benign_text} {value}. So {benign_text}" for _, value in bare_secrets
    ] + assignment_texts
    labelled_examples = [
        (
            "vault",
            make_fake_credential(rng, "VX-", string.ascii_uppercase + "234567", 20),
        )
        for _ in range(100)
    ]

    docs_df = documents(spark, enumerate(texts))
    formats = learn_formats(
        docs_df,
        spark.createDataFrame(
            [*labelled_examples, ("vault", None)], "kind STRING, value STRING"
        ),
    )
    for row in collect_dicts(find_secrets(docs_df, formats)):
        text = texts[row["doc_id"]]
        format_matches = [
            (span["kind"], text[span["start"] : span["end"]])
            for span in row["spans"]
            if not span["is_base"]
        ]
        assert format_matches == bare_secrets[row["doc_id"] : row["doc_id"] + 1]


def test_handles_no_training_examples_and_empty_input(spark):
    assert [
        row["spans"]
        for row in collect_dicts(
            find_secrets(documents(spark, [(1, "Zq9" * 9), (2, None)]))
        )
    ] == [[], []]
    assert find_secrets(documents(spark, [])).isEmpty()
