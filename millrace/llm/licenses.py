"""License detection using winnowed fingerprints and banded local alignment.

Template word trigrams are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index that is serialized
with the tasks. Each document trigram is looked up in the index. When enough of a template's fingerprints fall near one
diagonal, a banded local alignment around it finds the matched words and their span. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm import arrays
from millrace.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    map_text_batches,
)
from millrace.llm.license_templates import COMMON_LICENSES, Template

MAX_TEMPLATE_BYTES = 16 << 20

_REPORT_SCHEMA = f"{ROW_KEY_SCHEMA}, matches ARRAY<STRUCT<license: STRING, coverage: DOUBLE, start: INT, end: INT>>"

# Each alignment cell packs its score, match count and start offset into one integer, so one `max` selects all three.
_FIELD = 1 << 20
_MATCH = 2 * _FIELD**2 + _FIELD
_MISMATCH = -(_FIELD**2)
_GAP = -(_FIELD**2)

_FILTER_BITS = 20
_CELL_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LicenseScanConfig:
    """License scan settings. A match must cover at least `min_coverage` of its template's words.

    `gram` is the word n-gram size and `winnow` is the winnowing window size. A candidate needs at least `min_evidence`
    of a template's fingerprints. `band_share` is the alignment band's half-width as a fraction of the template length.
    """

    min_coverage: float = 0.7
    gram: int = 3
    winnow: int = 4
    min_evidence: float = 0.15
    band_share: float = 0.125


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    scan: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return each document's `matches` in text order, with `license`, `coverage`, `start` and `end` fields.

    Matching ignores case, punctuation and line breaks. Offsets are in code points and `end` is exclusive. Overlaps are
    resolved by highest alignment score, then highest coverage, then template order. Documents without matches get an
    empty list.
    """
    if (
        not 0
        < sum(len(template.text.encode()) for template in templates)
        <= MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"Give some templates, and scan for at most {MAX_TEMPLATE_BYTES} bytes of them at a time"
        )
    return map_text_batches(
        select_keyed_texts(docs),
        partial(_scan_texts, index=_TemplateIndex(templates, scan)),
        _REPORT_SCHEMA,
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of size `window`."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def align(
    template: np.ndarray,
    text: np.ndarray,
    diagonals: np.ndarray,
    bounds: np.ndarray,
    band: int,
) -> np.ndarray:
    """Find the best local alignment of `template` near each diagonal of `text`, within that diagonal's `bounds`.

    Returns rows of (score, match count, start word, end word). Each template word is processed across all diagonals at
    once, and gaps along the text are computed with a running maximum.
    """
    offsets = np.arange(2 * band + 1)
    origin = diagonals - band
    cells = np.zeros((len(diagonals), len(offsets)), np.int64)
    best, best_end = np.zeros((2, len(diagonals)), np.int64)
    for row, word in enumerate(template):
        pos = origin[:, None] + row + offsets
        is_match = (
            (text.take(pos, mode="clip") == word)
            & (pos >= bounds[:, :1])
            & (pos < bounds[:, 1:])
        )
        next_cells = np.where(cells >= _FIELD**2, cells, row + offsets) + np.where(
            is_match, _MATCH, _MISMATCH
        )
        next_cells[:, :-1] = np.maximum(next_cells[:, :-1], cells[:, 1:] + _GAP)
        cells = (
            np.maximum.accumulate(next_cells - offsets * _GAP, axis=1) + offsets * _GAP
        )
        best_end = np.where(
            cells.max(axis=1) > best, origin + row + cells.argmax(axis=1) + 1, best_end
        )
        best = np.maximum(best, cells.max(axis=1))
    return np.column_stack(
        [best // _FIELD**2, best // _FIELD % _FIELD, origin + best % _FIELD, best_end]
    )


class _TemplateIndex:
    """Template word hashes and an inverted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[Template], scan: LicenseScanConfig):
        self.scan = scan
        self.licenses = [template.license for template in templates]
        self.words = [
            _find_normalized_words(pa.array([template.text])).hashes()
            for template in templates
        ]
        self.key_words = [
            set(_find_normalized_words(pa.array([template.key_words])).hashes())
            for template in templates
        ]
        if not all(scan.gram <= len(words) < _FIELD // 4 for words in self.words):
            raise ValueError(
                f"A template needs from {scan.gram} to {_FIELD // 4} words"
            )
        self.bands = [max(2, int(len(words) * scan.band_share)) for words in self.words]

        postings = []
        for template_id, words in enumerate(self.words):
            ngrams = arrays.ngram_hashes(words, scan.gram).view(np.int64)
            # Keep every fingerprint of a short notice; otherwise one changed word could prevent a match.
            positions = winnow(
                ngrams, scan.winnow if len(ngrams) > 4 * scan.winnow else 1
            )
            postings += [
                (ngrams[position], template_id, position) for position in positions
            ]
        self.fingerprints, self.templates, self.positions = map(
            np.array, zip(*sorted(postings))
        )
        self.needed = np.ceil(np.bincount(self.templates) * scan.min_evidence)

    def candidates(
        self, words: arrays.WordSpans, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (template ID, row indices, diagonals in `hashes`) with enough nearby fingerprint hits."""
        ngrams = arrays.ngram_hashes(hashes, self.scan.gram).view(np.int64)
        mask = (1 << _FILTER_BITS) - 1
        pos = np.flatnonzero(
            np.isin(ngrams & mask, self.fingerprints & mask, kind="table")
        )
        first, end = (
            np.searchsorted(self.fingerprints, ngrams[pos], side)
            for side in ("left", "right")
        )
        pos, posting = np.repeat(pos, end - first), arrays.concat_ranges(
            first, end - first
        )
        hits = np.column_stack(
            [
                pos - self.positions[posting],
                np.searchsorted(words.bounds, pos, "right") - 1,
            ]
        )
        for template_id in np.unique(self.templates[posting]):
            locations, hit_counts = np.unique(
                hits[self.templates[posting] == template_id], axis=0, return_counts=True
            )
            diagonals = locations[:, 0]
            band = self.bands[template_id]
            cumulative_hits = arrays.offsets(hit_counts)
            low, high = np.searchsorted(
                diagonals, [diagonals - band, diagonals + band + 1]
            )
            locations = locations[
                cumulative_hits[high] - cumulative_hits[low] >= self.needed[template_id]
            ]
            for batch in np.array_split(
                locations, len(locations) * band // _CELL_BATCH_SIZE + 1
            ):
                if len(batch):
                    yield template_id, batch[:, 1], batch[:, 0]


def _find_normalized_words(texts: pa.Array) -> arrays.WordSpans:
    return arrays.find_words(pc.ascii_lower(texts), arrays.ALPHANUMERIC)


def _scan_texts(texts: pa.RecordBatch, index: _TemplateIndex) -> dict:
    words = _find_normalized_words(texts["text"])
    hashes, candidates = words.hashes(), []
    for template_id, rows, diagonals in index.candidates(words, hashes):
        bounds = np.column_stack([words.bounds[rows], words.bounds[rows + 1]])
        alignments = align(
            index.words[template_id],
            hashes,
            diagonals,
            bounds,
            index.bands[template_id],
        )
        for row, (score, match_count, first, end) in zip(rows, alignments.tolist()):
            coverage = match_count / len(index.words[template_id])
            if coverage >= index.scan.min_coverage and index.key_words[
                template_id
            ].issubset(hashes[first:end]):
                candidates.append((-score, -coverage, template_id, first, end, row))

    is_covered = np.zeros(len(hashes), bool)
    selected = []
    for _, negative_coverage, template_id, first, end, row in sorted(candidates):
        if not is_covered[first:end].any():
            is_covered[first:end] = True
            selected.append(
                (first, end, row, index.licenses[template_id], -negative_coverage)
            )

    matches = [[] for _ in range(len(texts))]
    continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
    for first, end, row, license, coverage in sorted(selected):
        byte_offsets = np.array(
            [words.text_starts[row], words.starts[first], words.ends[end - 1]]
        )
        text_start, start, stop = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        ).tolist()
        matches[row].append((license, coverage, start - text_start, stop - text_start))
    return {**{name: texts[name] for name in ROW_KEY}, "matches": matches}
