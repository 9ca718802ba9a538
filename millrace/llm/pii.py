"""PII detection using weak supervision.

Regex, gazetteer and context labelers vote on every candidate span. There is no ground truth, so
expectation-maximization estimates their accuracies from their agreement (Dawid and Skene, 1979). The resulting soft
labels train a logistic span classifier, which also uses the words in and around a span and makes the final prediction.

Texts are read once and never shuffled. Accuracies are estimated from all candidates, which Spark aggregates by vote
pattern; there are at most `len(KINDS) * 3 ** len(LABELERS)` patterns. The classifier is fitted on a bounded sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from millrace.llm import arrays
from millrace.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    sample_per_stratum,
    select_keyed_texts,
    map_text_batches,
    materialize,
)
from millrace.llm.pii_labelers import (
    FEATURE_COUNT,
    FINDERS,
    KINDS,
    LABELERS,
    CandidateFinder,
    features,
    is_valid,
)

_CANDIDATES_SCHEMA = f"""{ROW_KEY_SCHEMA}, candidates ARRAY<STRUCT<
    kind: STRING, start: INT, end: INT, is_base: BOOLEAN, votes: ARRAY<TINYINT>, features: ARRAY<INT>>>"""

# Assume a prior labeler accuracy of 80%, which also breaks the symmetry between the two classes in EM.
_PRIOR_RIGHT, _PRIOR_WRONG = 8, 2
_MIN_CLASS_PRIOR = 0.1
_EM_STEPS = 100
_DESCENT_STEPS = 100
_LEARNING_RATE = 0.5
_RIDGE = 1.0


@dataclass(frozen=True)
class PiiScanConfig:
    """PII scan settings. Non-base spans must exceed `min_probability`; `sample_per_kind` caps the training sample."""

    min_probability: float = 0.5
    sample_per_kind: int = 5000


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the positive class prior for each PII kind."""

    reliabilities: np.ndarray
    priors: np.ndarray

    @classmethod
    def fit(
        cls, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit by EM from the `counts` of vote patterns: rows of 1 (positive), -1 (negative) and 0 (abstain)."""
        prior_votes = _PRIOR_RIGHT + _PRIOR_WRONG
        model = cls(
            np.full(votes.shape[1], _PRIOR_RIGHT / prior_votes),
            np.full(len(KINDS), 0.5),
        )
        for _ in range(_EM_STEPS):
            positives = counts * model.probabilities(kinds, votes)
            correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
            priors = (np.bincount(kinds, positives, len(KINDS)) + 1) / (
                np.bincount(kinds, counts, len(KINDS)) + 2
            )
            reliabilities = (correct_votes + _PRIOR_RIGHT) / (
                counts @ (votes != 0) + prior_votes
            )
            model = cls(
                reliabilities.clip(0.5, 0.99),
                priors.clip(_MIN_CLASS_PRIOR, 1 - _MIN_CLASS_PRIOR),
            )
        return model

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each candidate is PII, given its kind and votes."""
        return _sigmoid(
            _log_odds(self.priors)[kinds] + votes @ _log_odds(self.reliabilities)
        )


def find_pii(docs: DataFrame, scan: PiiScanConfig = PiiScanConfig()) -> DataFrame:
    """Return each document's PII `spans`, sorted by kind and start offset, with `is_base` and `probability` fields.

    Base spans are well-formed email addresses, IPv4 addresses, card numbers and international phone numbers; they are
    always reported and may overlap. The classifier adds other formats of these and the remaining `KINDS`, unless they
    overlap a base span. Documents without PII get an empty list. Use `spans.redact` to mask the reported spans.
    """
    doc_candidates = materialize(
        map_text_batches(
            select_keyed_texts(docs), _generate_candidates, _CANDIDATES_SCHEMA
        )
    )
    candidates = doc_candidates.selectExpr("inline(candidates)").select(
        "kind", "votes", "features"
    )
    patterns = sorted(candidates.groupBy("kind", "votes").count().collect())
    label_model = LabelModel.fit(
        *_extract_kinds_and_votes(patterns),
        np.array([row["count"] for row in patterns], float),
    )
    sample = sample_per_stratum(candidates, "kind", scan.sample_per_kind)
    weights = fit_classifier(
        [row.features for row in sample],
        label_model.probabilities(*_extract_kinds_and_votes(sample)),
    )

    @arrow_udf("ARRAY<DOUBLE>")
    def classify(doc_features: pa.Array) -> pa.Array:
        span_features = doc_features.flatten()
        span_ids, _ = arrays.expand_lengths(np.asarray(span_features.value_lengths()))
        logits = np.bincount(
            span_ids, weights[np.asarray(span_features.flatten())], len(span_features)
        )
        return pa.ListArray.from_arrays(
            arrays.offsets(np.asarray(doc_features.value_lengths())), _sigmoid(logits)
        )

    scored = "zip_with(candidates, scores, (c, probability) -> struct(c.kind, c.start, c.end, c.is_base, probability))"
    accepted = f"filter({scored}, span -> span.is_base OR span.probability > {scan.min_probability})"
    return doc_candidates.withColumn(
        "scores", classify("candidates.features")
    ).selectExpr(*ROW_KEY, f"{accepted} AS spans")


def fit_classifier(examples: list[list[int]], soft_labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression on indicator features with AdaGrad and return its weights."""
    example_ids, _ = arrays.expand_lengths(
        np.array([len(indicators) for indicators in examples], int)
    )
    feature_ids = np.array(
        [indicator for indicators in examples for indicator in indicators], int
    )
    weights = np.zeros(FEATURE_COUNT)
    squared_gradient_sum = np.full(FEATURE_COUNT, 1e-3)
    for _ in range(_DESCENT_STEPS):
        errors = (
            _sigmoid(np.bincount(example_ids, weights[feature_ids], len(examples)))
            - soft_labels
        )
        gradient = (
            np.bincount(feature_ids, errors[example_ids], FEATURE_COUNT)
            + _RIDGE * weights
        )
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _generate_candidates(texts: pa.RecordBatch) -> dict:
    """Generate labeled candidates, prefiltering the texts for each finder with Arrow's linear-time regex engine."""
    prefilter_mask = np.column_stack(
        [pc.match_substring_regex(texts["text"], finder.gate) for finder in FINDERS]
    )
    candidates = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(prefilter_mask.any(axis=1)):
        finders = [
            finder
            for finder, has_match in zip(FINDERS, prefilter_mask[row])
            if has_match
        ]
        candidates[row] = _label_candidates(texts["text"][row].as_py(), finders)
    return {**{name: texts[name] for name in ROW_KEY}, "candidates": candidates}


def _label_candidates(text: str, finders: list[CandidateFinder]) -> list[tuple]:
    labeled, base_mask = [], bytearray(len(text))
    for finder in finders:
        for candidate in finder.candidates(text):
            start = candidate.start
            end = candidate.start + len(candidate.value)
            is_base = finder.is_base and is_valid(candidate.kind, candidate.value)
            if is_base:
                base_mask[start:end] = b"\1" * (end - start)
            votes = [labeler(candidate) for labeler in LABELERS]
            labeled.append(
                (candidate.kind, start, end, is_base, votes, features(candidate, votes))
            )
    filtered = [
        (kind, a, b, is_base, *rest)
        for kind, a, b, is_base, *rest in labeled
        if is_base or 1 not in base_mask[a:b]
    ]
    return sorted(filtered, key=lambda span: (KINDS.index(span[0]), span[1]))


def _extract_kinds_and_votes(rows: list) -> tuple[np.ndarray, np.ndarray]:
    kinds = np.array([KINDS.index(row.kind) for row in rows], int)
    return kinds, np.array([row.votes for row in rows], int).reshape(
        len(rows), len(LABELERS)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
