"""NumPy helpers for processing the words of a text batch in flat, contiguous arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Lookup tables of word bytes: everything except ASCII whitespace, or only ASCII alphanumerics and non-ASCII bytes
# (to cover letters and digits in any script).
NON_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte offsets of each word in `data`. Text `t` contains words `bounds[t]` to `bounds[t + 1]` (exclusive)."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_lengths(chunk_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        values = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[
            self.starts[word_idx] + 8 * chunk_idx
        ]
        remaining_bytes = lengths[word_idx] - 8 * chunk_idx
        values &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return segment_sums(
            mix64(mix64(values) + remaining_bytes.astype(np.uint64) * _GOLDEN),
            offsets(chunk_counts),
        )

    def strings(self, start_idx: np.ndarray, end_idx: np.ndarray) -> pa.Array:
        """Return the text of each word range from `start_idx` to `end_idx` (exclusive)."""
        view = memoryview(self.data)
        return pa.array(
            [
                bytes(view[a:b])
                for a, b in zip(self.starts[start_idx], self.ends[end_idx - 1])
            ],
            pa.string(),
        )


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def find_words(
    texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NON_SPACE
) -> WordSpans:
    """Tokenize non-null texts into runs of `word_bytes`."""
    data, bounds = text_bytes(texts)
    is_word_byte = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, bounds[:-1], starts, ends, np.searchsorted(starts, bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive values in O(log ngram_size) passes."""
    return _sliding_reduce(
        hashes, ngram_size, lambda left, right: mix64(left * _FIRST + right)
    )


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    return _sliding_reduce(values, window_size, np.minimum)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_idx = np.repeat(np.arange(len(lengths)), lengths)
    return segment_idx, np.arange(len(segment_idx)) - offsets(lengths)[segment_idx]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive bounds. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[bounds]
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each run, given a mask of run starts."""
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def _sliding_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values
