"""A per-shard FM-index, built by a single task, with search vectorized across passages.

The text and its suffix array are discarded after construction. The index stores the Burrows-Wheeler transform and
each suffix's owner as bit-packed wavelet trees, plus the longest common prefix (LCP) array, which lets a failed match
be shortened instead of restarted (Ohlebusch, Gog and Kuegel, "Computing Matching Statistics and Maximal Exact Matches
on Compressed Full-Text Indexes", 2010).
"""

import numpy as np

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class WaveletTree:
    """A sequence of small integers stored as one bit vector per level, in the pointerless wavelet matrix layout.

    Queries take `ranges` of shape (2, n), holding the start and exclusive end positions of n ranges.
    """

    def __init__(self, values: np.ndarray, max_value: int):
        self.levels = []
        for shift in reversed(range(int(max_value).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            blocks = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            counts = np.bitwise_count(blocks)
            self.levels.append(
                (
                    shift,
                    blocks,
                    np.cumsum(counts, dtype=np.int32) - counts,
                    len(bits) - bits.sum(),
                )
            )
            values = np.concatenate([values[~bits], values[bits]])

    def follow(self, values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Map each position into its value's leaf: the value's rank at that position plus the leaf's start offset."""
        for shift, blocks, ones_before, n_zeros in self.levels:
            ranks = _rank(blocks, ones_before, ranges)
            ranges = np.where(values >> shift & 1, n_zeros + ranks, ranges - ranks)
        return ranges

    def holds_less(self, values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Return whether each range contains an element smaller than the corresponding entry of `values`."""
        has_smaller = np.zeros(len(values), bool)
        for shift, blocks, ones_before, n_zeros in self.levels:
            ranks = _rank(blocks, ones_before, ranges)
            is_bit_set = (values >> shift & 1).astype(bool)
            left_ranges = ranges - ranks
            has_smaller |= is_bit_set & (left_ranges[0] < left_ranges[1])
            ranges = np.where(is_bit_set, n_zeros + ranks, left_ranges)
        return has_smaller


class FMIndex:
    """An index over concatenated passages of positive `symbols`, delimited by `offsets`, each with an owner rank."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet_size: int,
    ):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, self.shared = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self.beyond_owners = owners.max() + 1
        self.owners = WaveletTree(
            np.repeat(owners, np.diff(offsets) + 1)[suffix_array], self.beyond_owners
        )
        alphabet = np.arange(alphabet_size + 1)
        counts = np.bincount(text, minlength=alphabet_size + 1)
        self.leaf_to_row = (
            np.cumsum(counts)
            - counts
            - self.transform.follow(alphabet, np.zeros_like(alphabet))
        )
        self.wider = np.stack(
            [
                _find_previous_smaller(self.shared),
                self.size - _find_previous_smaller(self.shared[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each query position, among indexed passages with a smaller owner rank.

        Uses backward search. Each step prepends one symbol to the match or, if that fails, truncates the match on the
        right to its parent LCP interval, the next length shared by more suffixes.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, cursor, owners = (
            offsets[:-1],
            offsets[1:] - 1,
            np.minimum(owners, self.beyond_owners),
        )
        lengths = np.zeros(len(cursor), np.int64)
        ranges = np.stack([lengths, lengths + self.size])
        while (active := cursor >= starts).any():
            starts, cursor, owners, lengths, ranges = (
                state[..., active]
                for state in (starts, cursor, owners, lengths, ranges)
            )
            extended_ranges = self.leaf_to_row[symbols[cursor]] + self.transform.follow(
                symbols[cursor], ranges
            )
            can_extend = self.owners.holds_less(owners, extended_ranges)
            boundary = np.where(
                self.shared[ranges[0]] >= self.shared[ranges[1]], ranges[0], ranges[1]
            )
            should_advance = can_extend | (lengths == 0)
            lengths = np.where(can_extend, lengths + 1, self.shared[boundary])
            ranges = np.where(can_extend, extended_ranges, self.wider[:, boundary])
            statistics[cursor] = lengths
            cursor = cursor - should_advance
        return statistics


def _rank(
    blocks: np.ndarray, ones_before: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    block_index = positions >> 6
    return ones_before.take(block_index) + np.bitwise_count(
        blocks.take(block_index) & _LOW_BIT_MASKS.take(positions & 63)
    )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP array, padded with 0 at both ends.

    The zero terminators are ranked by position so that no match crosses a passage boundary.
    """
    is_terminator = text == 0
    keys = np.where(
        is_terminator, np.cumsum(is_terminator), text.astype(np.int64) + len(text)
    )
    ranks = []
    while True:
        unique_keys, rank = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(text):
            break
        keys = rank * len(text) + np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank.astype(np.int32))
    suffix_array = np.argsort(rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(1 << len(ranks)))


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value (0 if none) by pointer jumping. The first value must be 0."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
