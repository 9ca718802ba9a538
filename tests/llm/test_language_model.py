"""Tests comparing lattice likelihoods with exhaustive segmentation, and document scores with a Python reference."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from millrace.llm.language_model import ScoringConfig, score_documents
from millrace.llm.lattice import Lattice, Vocabulary
from millrace.llm.plans import VOCABULARY_FILE
from tests.llm.corpora import EDGE_CASE_ROWS, documents, lower, generate_text, words
from tests.support import assert_same_rows, collect_dicts

VOCABULARY = Vocabulary(
    {
        b" ": 5,
        b"a": 4,
        b"b": 3,
        b"ab": 6,
        b" a": 2,
        b"bab": 1,
        b" w": 3,
        b"1": 2,
        "é".encode(): 1,
    }
)


def iter_segmentations(remaining: bytes):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in iter_segmentations(remaining[len(piece) :])
            )


def test_forward_backward_matches_exhaustive_segmentation():
    texts = ["abab", "a", "bababab", "éb\U0001f600", "zz"]
    counts = np.array([3, 1, 2, 5, 1])
    likelihoods = []
    expected_counts = np.zeros(len(VOCABULARY.pieces))
    for text, count in zip(texts, counts):
        paths = [
            (path, VOCABULARY.prior[path].prod())
            for path in iter_segmentations(f" {text}".encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(expected_counts, path, count * prob / likelihoods[-1])
    lattice = Lattice(pa.array(texts), VOCABULARY)
    assert lattice.log_likelihoods(np.log(VOCABULARY.prior)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(VOCABULARY.prior), counts) == pytest.approx(
        expected_counts
    )


def test_blockwise_evaluation_matches_sequential_on_long_segments(monkeypatch):
    texts = pa.array(["ab" * 17_000, "a", f"z{'ba' * 2500}z{'ab' * 2100}"])
    log_probs = np.log(VOCABULARY.prior)
    counts = np.array([2, 1, 3])
    blockwise = Lattice(texts, VOCABULARY)
    monkeypatch.setattr("millrace.llm.lattice._LONG_STRETCH", math.inf)
    sequential = Lattice(texts, VOCABULARY)
    assert (len(blockwise.long_stretches), len(sequential.long_stretches)) == (3, 0)
    assert blockwise.log_likelihoods(log_probs) == pytest.approx(
        sequential.log_likelihoods(log_probs), rel=1e-10
    )
    assert blockwise.expected_counts(log_probs, counts) == pytest.approx(
        sequential.expected_counts(log_probs, counts)
    )


def compute_expected_scores(rows, prior_pieces):
    tokenized_docs = [
        (doc_id, doc_id is not None and doc_id % 4 == 1, words(lower(text)))
        for doc_id, text, *_ in rows
    ]
    train_counts = Counter(
        token
        for _, held_out, doc_words in tokenized_docs
        if not held_out
        for token in [*doc_words, None]
    )
    distinct_words = sorted(
        {word for _, _, doc_words in tokenized_docs for word in doc_words}
    )
    lattice = Lattice(pa.array(distinct_words), VOCABULARY)
    eos_adjusted_prior = VOCABULARY.prior * prior_pieces / (prior_pieces + 1)
    piece_counts = lattice.expected_counts(
        np.log(eos_adjusted_prior),
        np.array([train_counts[word] for word in distinct_words]),
    )
    weights = np.append(
        piece_counts + prior_pieces * VOCABULARY.prior, train_counts[None] + 1
    )
    weights = np.log(weights / weights.sum())
    token_log_probs = dict(
        zip(
            [*distinct_words, None],
            [*lattice.log_likelihoods(weights[:-1]), weights[-1]],
        )
    )
    num_train_tokens = train_counts.total()
    for doc_id, held_out, doc_words in tokenized_docs:
        tokens = [*doc_words, None]
        base_score = sum(
            math.log10(
                (train_counts[token] + 1) / (num_train_tokens + len(train_counts) + 1)
            )
            for token in tokens
        )
        score = float(sum(token_log_probs[token] for token in tokens)) / math.log(10)
        yield doc_id, held_out, len(tokens), sum(
            token in train_counts for token in tokens
        ), num_train_tokens, base_score, score


@pytest.mark.parametrize(
    "scoring",
    [ScoringConfig(), ScoringConfig(frequent_words=50)],
    ids=["looked up", "joined"],
)
def test_document_scores_match_python_reference(spark, scoring):
    rows = [
        *((n, generate_text(n, 40, 200) + " ABab" * (n % 3)) for n in range(60)),
        *EDGE_CASE_ROWS,
    ]
    scores_df = score_documents(
        documents(spark, rows), VOCABULARY, expr("pmod(doc_id, 4) = 1"), scoring
    )
    assert_same_rows(
        scores_df.drop("text_hash"),
        list(compute_expected_scores(rows, scoring.prior_pieces)),
    )


def test_adapting_pretrained_vocabulary_improves_held_out_score(spark, sample_dir):
    vocabulary = Vocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = expr("doc_id % 5 = 0")
    score_before, score_after = (
        score_documents(docs_df, vocabulary, held_out, ScoringConfig(steps))
        .filter("held_out")
        .agg(F.sum("score"))
        .first()[0]
        for steps in (0, 1)
    )
    assert 0.9 * score_before < score_after < 0


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = collect_dicts(
        score_documents(documents(spark, [(1, "ab ab")]), VOCABULARY, lit(True))
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert -math.inf < row["score"] < 0
    assert score_documents(documents(spark, []), VOCABULARY).isEmpty()
