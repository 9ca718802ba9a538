"""Document likelihood scoring with a unigram subword language model.

A text's probability is summed over all segmentations rather than taken from the best one. Pieces never cross
whitespace, so the sum factorizes over words, and the log-space forward algorithm runs once per distinct word.

The vocabulary is pretrained and fixed. Its scores weight the segmentations of the training words, and the expected
piece counts then adapt those scores to the corpus. A word-level unigram model provides a baseline score.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from millrace.llm import arrays
from millrace.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    TRANSFER_BYTES,
    select_keyed_texts,
    map_text_batches,
    materialize,
)
from millrace.llm.lattice import Lattice, Vocabulary
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.joins import join_lookup

# Per-word columns that are summed for each document.
_SCORE_TERMS = ("n_known", "base_score", "score")
_PARTIAL_SCORES_SCHEMA = f"""{ROW_KEY_SCHEMA}, held_out BOOLEAN, rare_words ARRAY<STRING>,
    frequent STRUCT<n_words: BIGINT, n_known: DOUBLE, base_score: DOUBLE, score: DOUBLE>"""

_LATTICE_BYTES = 256 << 10
_MAX_FREQUENT_WORD_LENGTH = 32


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for vocabulary adaptation and document scoring.

    Adaptation runs `adaptation_steps` EM iterations, using the vocabulary's scores as a prior worth `prior_pieces`
    pseudocounts. At most `frequent_words` short words are sent to each task as a lookup table, and the rest are
    joined. That limit affects only performance.
    """

    adaptation_steps: int = 1
    prior_pieces: int = 10_000
    frequent_words: int = 200_000


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    config: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Return each document's log10 probability as `score`, training on all rows that are not `held_out`.

    Text is ASCII-lowercased and tokenized into words plus one end-of-sequence (EOS) token; an empty text has only EOS.
    The result also includes `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and `base_score`, the word
    unigram score with add-one smoothing. A null `held_out` is treated as false. Duplicate rows each count in training.
    With no training data, the vocabulary's original scores are used.
    """
    texts = select_keyed_texts(
        docs,
        held_out=lit(False) if held_out is None else coalesce(held_out, lit(False)),
    )
    batch_counts = map_text_batches(
        texts.select("text", "held_out"),
        _count_tokens,
        "text STRING, n BIGINT",
        TRANSFER_BYTES,
    )
    token_counts = materialize(aggregate(batch_counts, ["text"], n="sum(n)"))
    n_train, n_distinct, n_eos = token_counts.selectExpr(
        "coalesce(sum(n), 0)",
        "count_if(n > 0)",
        "coalesce(sum(n) FILTER (WHERE text IS NULL), 0)",
    ).first()
    words = token_counts.filter("text IS NOT NULL")
    log_weights, eos_log_prob = _adapt_vocabulary(
        words.filter("n > 0"), n_eos, vocabulary, config
    )

    def score_words(batch: pa.RecordBatch) -> dict:
        log_likelihoods = Lattice(batch["text"], vocabulary).log_likelihoods(
            log_weights
        )
        return {
            "word": batch["text"],
            "n": batch["n"],
            "score": log_likelihoods / math.log(10),
        }

    scored = map_text_batches(
        words, score_words, "word STRING, n BIGINT, score DOUBLE", _LATTICE_BYTES
    )
    word_scores = with_columns(
        materialize(scored),
        n_known="if(n > 0, 1d, 0d)",
        base_score=f"log10((n + 1) / {n_train + n_distinct + 1})",
    )
    return _sum_score_terms(texts, word_scores, config).selectExpr(
        *ROW_KEY,
        "held_out",
        "n_words + 1 AS n_tokens",
        f"CAST(n_known AS BIGINT) + {int(n_eos > 0)} AS n_known",
        f"{n_train}L AS train_tokens",
        f"base_score + {math.log10((n_eos + 1) / (n_train + n_distinct + 1))!r}d AS base_score",
        f"score + {eos_log_prob / math.log(10)!r}d AS score",
    )


def _adapt_vocabulary(
    words: DataFrame, n_eos: int, vocabulary: Vocabulary, config: ScoringConfig
) -> tuple[np.ndarray, float]:
    """Estimate piece and EOS log probabilities with EM. Each iteration collects one count per piece to the driver."""

    def estimate_log_probs(
        expected_counts: np.ndarray, n_eos: int
    ) -> tuple[np.ndarray, float]:
        counts = expected_counts + config.prior_pieces * vocabulary.prior
        total = counts.sum() + n_eos + 1
        return np.log(counts / total), math.log((n_eos + 1) / total)

    log_weights, eos_log_prob = estimate_log_probs(np.zeros_like(vocabulary.prior), 0)
    for _ in range(config.adaptation_steps):
        e_step = partial(
            _compute_expected_piece_counts,
            vocabulary=vocabulary,
            log_weights=log_weights,
        )
        piece_counts = (
            map_text_batches(words, e_step, "piece INT, n DOUBLE", _LATTICE_BYTES)
            .groupBy("piece")
            .sum("n")
        )
        expected_counts = np.zeros_like(vocabulary.prior)
        for piece, count in piece_counts.collect():
            expected_counts[piece] = count
        log_weights, eos_log_prob = estimate_log_probs(expected_counts, n_eos)
    return log_weights, eos_log_prob


def _sum_score_terms(
    texts: DataFrame, word_scores: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Sum the word scores for each row. Frequent words are looked up map-side, so only rare words are shuffled."""
    score_frequent = partial(
        _score_frequent_words,
        frequent=_collect_frequent_words(word_scores, config.frequent_words),
    )
    partial_scores = map_text_batches(
        texts, score_frequent, _PARTIAL_SCORES_SCHEMA, TRANSFER_BYTES
    )
    rare_words = partial_scores.selectExpr(
        "*", "posexplode_outer(rare_words) AS (place, word)"
    ).selectExpr(
        *ROW_KEY,
        "held_out",
        "word",
        "if(coalesce(place, 0) = 0, frequent, NULL) AS frequent",
    )
    doc_scores = aggregate(
        join_lookup(rare_words, word_scores, ["word"], "left"),
        [*ROW_KEY, "held_out"],
        copies="count(frequent)",
        n_words="max(frequent.n_words)",
        **{
            term: f"max(frequent.{term}) + coalesce(sum({term}), 0) / count(frequent)"
            for term in _SCORE_TERMS
        },
    )
    return doc_scores.selectExpr("*", "explode(sequence(1, copies)) AS copy")


def _collect_frequent_words(word_scores: DataFrame, max_words: int) -> pa.Table:
    """Collect up to `max_words` of the most frequent short words, taking only whole log-scale frequency bands."""
    short_words = word_scores.filter(
        f"n > 0 AND octet_length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"
    )
    banded = with_columns(short_words, band="floor(4 * log2(n))")
    bands = sorted(banded.groupBy("band").count().collect(), reverse=True)
    top_bands = [
        row.band
        for row, n_words in zip(bands, np.cumsum([row["count"] for row in bands]))
        if n_words <= max_words
    ]
    return (
        banded.filter(col("band").isin(top_bands))
        .select("word", *_SCORE_TERMS)
        .toArrow()
        .combine_chunks()
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the batch's ASCII-lowercased words and the row index of each word."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = np.asarray(pc.binary_length(tokens.flatten())) > 0
    return (
        tokens.flatten().filter(is_word),
        np.asarray(tokens.value_parent_indices())[is_word],
    )


def _count_tokens(texts: pa.RecordBatch) -> dict:
    """Return each distinct word in the batch with its training count, plus a null entry holding the EOS count."""
    words, rows = _tokenise(texts["text"])
    encoded = words.dictionary_encode()
    is_train = ~np.asarray(texts["held_out"])
    counts = np.bincount(
        np.asarray(encoded.indices)[is_train[rows]], minlength=len(encoded.dictionary)
    )
    return {
        "text": pa.concat_arrays([encoded.dictionary, pa.nulls(1, words.type)]),
        "n": np.append(counts, is_train.sum()),
    }


def _compute_expected_piece_counts(
    words: pa.RecordBatch, vocabulary: Vocabulary, log_weights: np.ndarray
) -> dict:
    counts = Lattice(words["text"], vocabulary).expected_counts(
        log_weights, np.asarray(words["n"])
    )
    return {"piece": np.flatnonzero(counts), "n": counts[counts > 0]}


def _score_frequent_words(texts: pa.RecordBatch, frequent: pa.Table) -> dict:
    words, rows = _tokenise(texts["text"])
    lookup_indices = np.asarray(pc.index_in(words, frequent["word"]).fill_null(-1))
    sums = [
        np.bincount(
            rows, np.append(frequent[term], 0.0)[lookup_indices], len(texts)
        ).astype(float)
        for term in _SCORE_TERMS
    ]
    rare_offsets = arrays.offsets(
        np.bincount(rows[lookup_indices < 0], minlength=len(texts))
    )
    return {
        **{name: texts[name] for name in (*ROW_KEY, "held_out")},
        "rare_words": pa.ListArray.from_arrays(
            rare_offsets, words.filter(lookup_indices < 0)
        ),
        "frequent": pa.StructArray.from_arrays(
            [np.bincount(rows, minlength=len(texts)), *sums], ["n_words", *_SCORE_TERMS]
        ),
    }
