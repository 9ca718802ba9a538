"""Task-local shingle set operations on batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm import arrays


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the count per text."""
    words = arrays.find_words(pc.ascii_lower(texts))
    counts = np.diff(words.bounds)
    padded_offsets = arrays.offsets(np.maximum(counts, shingle_words))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[arrays.concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    shingles = arrays.ngram_hashes(hashes, shingle_words)[
        arrays.concat_ranges(padded_offsets[:-1], counts)
    ]
    for text_shingles in np.split(shingles, np.cumsum(counts[:-1])):
        text_shingles.sort()
    distinct_mask = arrays.run_start_mask(
        np.repeat(np.arange(len(counts)), counts), shingles
    )
    return shingles[distinct_mask], arrays.segment_sums(
        distinct_mask, arrays.offsets(counts)
    )


def build_count_vectors(
    shingles: np.ndarray, sizes: np.ndarray, dimensions: int
) -> np.ndarray:
    """Hash each set's shingles into `dimensions` buckets and return the per-bucket counts."""
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * dimensions, sizes)
        + (shingles >> 32).view(np.int64) % dimensions
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * dimensions)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, dimensions)


class FlattenedSets:
    """Integer sets stored in one flat array, for computing exact intersection sizes."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        encoded = pa.array(elements).dictionary_encode()
        self.elements = np.asarray(encoded.indices)
        self.marked = np.zeros(len(encoded.dictionary), bool)
        self.sizes = sizes
        self.bounds = arrays.offsets(sizes)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair. Pairs with the same `left` set should be adjacent."""
        overlap_sizes = np.zeros(len(left), np.int64)
        for first, last in zip(*arrays.run_bounds(arrays.run_start_mask(left))):
            left_elements = self.elements[
                self.bounds[left[first]] : self.bounds[left[first] + 1]
            ]
            right_ids = right[first : last + 1]
            if len(left_elements):
                self.marked[left_elements] = True
                in_left = self.marked.take(
                    self.elements.take(
                        arrays.concat_ranges(
                            self.bounds[right_ids], self.sizes[right_ids]
                        )
                    )
                )
                overlap_sizes[first : last + 1] = arrays.segment_sums(
                    in_left, arrays.offsets(self.sizes[right_ids])
                )
                self.marked[left_elements] = False
        return overlap_sizes
