"""Secret detection using formats inferred from labelled credentials.

Base regex rules detect secrets with a recognizable pattern. The matched values, plus any labelled by the caller, train
one probabilistic automaton per kind. Every long token is then scored and flagged if it is much more likely under a
learned format than under the corpus's background byte model. This catches keys pasted without a `token =` prefix.

Texts are never shuffled, and no secret is written to a table. Training uses only a bounded sample of values.
"""

import math
import re
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm import arrays
from millrace.llm.automata import Automaton, infer_automaton
from millrace.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    TRANSFER_BYTES,
    sample_per_stratum,
    select_keyed_texts,
    map_text_batches,
)

# Maps kind to (regex, minimum value length). The value is the capture group if there is one, else the whole match.
_BASE_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 16),
    "hex": ("[0-9a-f]{32,}", 32),
}
BASE_KINDS = tuple(_BASE_RULES)

_TOKEN_CHARS = "A-Za-z0-9+/_-"
_FIRST_CHAR_LOG_PROBABILITY = -math.log(66)
# Pseudocounts per preceding byte, spread by overall byte frequency, so a few secrets cannot skew the background model.
_SMOOTHING_BYTES = 1000
_REPORT_SCHEMA = f"""{ROW_KEY_SCHEMA},
    spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, is_base: BOOLEAN, log_odds: DOUBLE>>"""


@dataclass(frozen=True)
class SecretScanConfig:
    """Settings for learning secret formats and scanning for them.

    A token of at least `min_length` characters is flagged if a format outscores the background model by at least
    `min_log_odds` nats. Each format is trained on at most `sample_per_kind` distinct values of up to
    `max_example_length` characters. Automaton states are not merged if they differ at the given `significance` level.
    """

    min_length: int = 16
    min_log_odds: float = 10.0
    sample_per_kind: int = 1000
    max_example_length: int = 200
    significance: float = 0.001


@dataclass(frozen=True)
class SecretFormats:
    """The automaton and minimum example length per kind, and the background byte-bigram log probabilities."""

    automata: dict[str, tuple[Automaton, int]]
    background: np.ndarray

    def best(self, value: str) -> tuple[float, str | None]:
        """Return the log odds of the most likely format against the background model, and that format's kind."""
        best_score, best_kind = -math.inf, None
        for kind, (automaton, min_length) in self.automata.items():
            if (
                len(value) >= min_length
                and (score := automaton.log_likelihood(value)) > best_score
            ):
                best_score, best_kind = score, kind
        if best_kind is None:
            return best_score, best_kind
        codes = np.frombuffer(value.encode(), np.uint8)
        return (
            best_score
            - _FIRST_CHAR_LOG_PROBABILITY
            - float(self.background[codes[:-1], codes[1:]].sum()),
            best_kind,
        )


def learn_formats(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    scan: SecretScanConfig = SecretScanConfig(),
) -> SecretFormats:
    """Learn secret formats from base rule matches and optional labelled examples.

    `labelled` has `kind` and `value` columns and should contain only a few distinct kinds.
    """
    texts = select_keyed_texts(docs).select("text")
    examples = map_text_batches(
        texts, _extract_base_values, "kind STRING, value STRING"
    )
    if labelled is not None:
        examples = examples.union(labelled.select("kind", "value").dropna())
    valid_examples = examples.filter(
        f"length(value) BETWEEN 1 AND {scan.max_example_length}"
    )
    automata = {}
    for kind, rows in groupby(
        sample_per_stratum(valid_examples, "kind", scan.sample_per_kind),
        lambda row: row.kind,
    ):
        values = [row.value for row in rows]
        automata[kind] = (
            infer_automaton(values, scan.significance),
            min(map(len, values)),
        )

    counts = np.zeros((256, 256))
    byte_pairs = map_text_batches(
        texts, _count_byte_pairs, "pair INT, n BIGINT", TRANSFER_BYTES
    )
    for pair, count in byte_pairs.groupBy("pair").sum("n").collect():
        counts[divmod(pair, 256)] = count
    counts += _SMOOTHING_BYTES * (counts.sum(axis=0) + 1) / (counts.sum() + 256)
    return SecretFormats(automata, np.log(counts / counts.sum(axis=1, keepdims=True)))


def find_secrets(
    docs: DataFrame,
    formats: SecretFormats | None = None,
    scan: SecretScanConfig = SecretScanConfig(),
) -> DataFrame:
    """Return each document's secret `spans`, ordered by start then kind, with `is_base` and the value's `log_odds`.

    Base spans are full matches of the base rules; they are always reported and may overlap. A token that matches a
    learned format is reported under that kind unless it overlaps a base span. If `formats` is omitted, it is learned
    from `docs`; with no training examples, only base spans are reported. Texts without secrets get an empty list.
    Use `spans.redact` to mask the results.
    """
    formats = formats or learn_formats(docs, scan=scan)
    return map_text_batches(
        select_keyed_texts(docs),
        partial(_scan_texts, formats=formats, scan=scan),
        _REPORT_SCHEMA,
    )


def _find_base_matches(texts: pa.Array) -> list[list[tuple[str, int, int, str]]]:
    """Return each text's base rule matches as (kind, start, end, value), prefiltering with Arrow's fast regex engine."""
    matches = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _BASE_RULES.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(value := match[match.lastindex or 0]) >= min_length:
                    matches[row].append((kind, *match.span(), value))
    return matches


def _extract_base_values(texts: pa.RecordBatch) -> dict:
    examples = {
        (kind, value)
        for matches in _find_base_matches(texts["text"])
        for kind, _, _, value in matches
    }
    return {
        "kind": [kind for kind, _ in examples],
        "value": [value for _, value in examples],
    }


def _count_byte_pairs(texts: pa.RecordBatch) -> dict:
    data, offsets = arrays.text_bytes(texts["text"])
    has_previous = np.ones(len(data) + 1, bool)
    has_previous[offsets] = False
    counts = np.bincount(
        (data[:-1].astype(np.uint16) << 8 | data[1:])[has_previous[1:-1]]
    )
    return {"pair": np.flatnonzero(counts), "n": counts[counts > 0]}


def _scan_texts(
    texts: pa.RecordBatch, formats: SecretFormats, scan: SecretScanConfig
) -> dict:
    boundary_char = f"[{_TOKEN_CHARS}]"
    inner_char = f"[.{_TOKEN_CHARS}]"
    token_pattern = re.compile(
        f"(?<!{boundary_char}){boundary_char}{inner_char}{{{scan.min_length - 2},}}{boundary_char}=*"
    )
    spans_per_text = []
    for text, matches in zip(
        texts["text"].to_pylist(), _find_base_matches(texts["text"])
    ):
        spans, base_mask = [], bytearray(len(text))
        for kind, start, end, value in matches:
            spans.append((kind, start, end, True, formats.best(value)[0]))
            base_mask[start:end] = b"\1" * (end - start)
        for token in token_pattern.finditer(text):
            log_odds, kind = formats.best(token[0])
            if (
                log_odds >= scan.min_log_odds
                and 1 not in base_mask[token.start() : token.end()]
            ):
                spans.append((kind, *token.span(), False, log_odds))
        spans_per_text.append(sorted(spans, key=lambda span: span[1]))
    return {**{name: texts[name] for name in ROW_KEY}, "spans": spans_per_text}
