"""Subword segmentation lattice for a batch of words."""

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa

from millrace.llm import arrays

_WORD_START = " "
_ZIPF_OFFSET = 2.7

_LONG_STRETCH = 4096
_NODE_BATCH_SIZE = 1 << 15
# Finite substitute for log(0), since subtracting -inf from -inf gives NaN.
_LOG_ZERO = -1e30


class Vocabulary:
    """UTF-8 subword pieces with prior probabilities and a lookup trie. A leading space marks the start of a word."""

    def __init__(self, weights: Mapping[bytes, float]):
        """Add any single bytes missing from `weights` at the minimum weight, so every word can be segmented."""
        weights = {
            **dict.fromkeys(
                (bytes([byte]) for byte in range(256)), min(weights.values())
            ),
            **weights,
        }
        self.pieces = sorted(weights)
        self.prior = np.array([weights[piece] for piece in self.pieces]) / sum(
            weights.values()
        )

        # Breadth-first numbering keeps the edges (encoded as parent * 256 + byte) sorted; edge n leads to node n + 1.
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        self.edges = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str | os.PathLike) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model file. The file is only needed on the driver.

        Unigram scores are log probabilities and are used directly. BPE scores are integer ranks, which are converted
        to probabilities using Zipf's law.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece
            for piece in range(model.vocab_size())
            if not any(check(piece) for check in special_checks)
        ]
        ids.sort(key=model.get_score, reverse=True)
        scores = np.array([model.get_score(piece) for piece in ids])
        are_ranks = (scores == scores.round()).all()
        weights = Counter()
        for piece, weight in zip(
            ids,
            1 / (np.arange(len(ids)) + _ZIPF_OFFSET) if are_ranks else np.exp(scores),
        ):
            weights[
                model.id_to_piece(piece)
                .replace("\N{LOWER ONE EIGHTH BLOCK}", _WORD_START)
                .encode()
            ] += weight
        return cls(
            {
                piece: weight
                for piece, weight in weights.items()
                if _WORD_START.encode() not in piece[1:]
            }
        )


class Lattice:
    """A graph with a node at each byte boundary of each word and an arc for each matching vocabulary piece.

    Every path passes through the cut nodes (`is_joint`), which no arc skips. The sublattices (stretches) between them
    are independent, so computation is vectorized across them and even text without whitespace needs few iterations.
    Long sublattices, such as a run of one repeated character, are split into blocks for the same reason.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, bounds = arrays.text_bytes(words)
        node_offsets = arrays.offsets(np.diff(bounds) + 2)
        self.size = int(node_offsets[-1])
        self.word_starts = node_offsets[:-1]
        next_byte = np.full(self.size, ord(_WORD_START), np.uint8)
        next_byte[arrays.concat_ranges(self.word_starts + 1, np.diff(bounds))] = data
        in_word = np.ones(self.size, bool)
        in_word[node_offsets[1:] - 1] = False

        # Traverse the trie from all nodes at once. Row n holds the (n + 1)-byte piece starting at each node, or -1.
        start = np.flatnonzero(in_word)
        trie_node, rows = np.zeros_like(start), []
        while len(start):
            edge = trie_node * 256 + next_byte[start + len(rows)]
            trie_node = np.searchsorted(vocabulary.edges, edge) + 1
            has_edge = vocabulary.edges.take(trie_node - 1, mode="clip") == edge
            rows.append(np.full(self.size, -1, np.int32))
            rows[-1][start[has_edge]] = vocabulary.piece_at[trie_node[has_edge]]
            is_active = has_edge & in_word[start + len(rows)]
            start = start[is_active]
            trie_node = trie_node[is_active]
        self.arcs = np.stack(rows)

        nodes = np.arange(self.size)
        max_arc_lengths = reduce(
            np.maximum,
            (length * (pieces >= 0) for length, pieces in enumerate(rows, 1)),
        )
        self.is_joint = (
            np.append(0, np.maximum.accumulate(nodes + max_arc_lengths)[:-1]) <= nodes
        )
        cut_nodes = np.flatnonzero(self.is_joint)
        sublattices = np.column_stack([cut_nodes[:-1], cut_nodes[1:]])[
            in_word[cut_nodes[:-1]]
        ]
        is_long = sublattices[:, 1] - sublattices[:, 0] > _LONG_STRETCH
        (self.first, self.last), self.long_stretches = (
            sublattices[~is_long].T,
            sublattices[is_long],
        )

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        log_alpha = self._recurse(np.append(log_weights, -np.inf), forward=True)
        return np.add.reduceat(log_alpha * self.is_joint, self.word_starts)

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by `word_counts`."""
        weights = np.append(log_weights, -np.inf)
        counts = np.zeros(len(log_weights))
        log_alpha = self._recurse(weights, forward=True)
        log_beta = self._recurse(weights, forward=False)
        log_norm = log_beta[self.is_joint][np.cumsum(self.is_joint) - 1]
        log_alpha[self.is_joint] = log_beta[self.is_joint] = 0
        occurrences = np.repeat(
            word_counts, np.diff(self.word_starts, append=self.size)
        )
        for length, pieces in enumerate(self.arcs, 1):
            start = np.flatnonzero(pieces >= 0)
            log_posterior = (
                log_alpha[start]
                + weights[pieces[start]]
                + log_beta[start + length]
                - log_norm[start]
            )
            counts += np.bincount(
                pieces[start], occurrences[start] * np.exp(log_posterior), len(counts)
            )
        return counts

    def _recurse(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        """Return each node's log total path weight from its sublattice's start (forward) or to its end (backward)."""
        scores = np.zeros(self.size)
        for step, sublattices in self._steps():
            lengths = np.arange(1, min(step, len(self.arcs)) + 1)[:, None]
            node = (
                self.first[sublattices] + step
                if forward
                else self.last[sublattices] - step
            )
            adjacent = node - lengths if forward else node + lengths
            terms = (
                scores[adjacent] * (lengths < step)
                + weights[self.arcs[lengths - 1, adjacent if forward else node]]
            )
            scores[node] = _log_sum_exp(terms)
        for first, last in self.long_stretches:
            for nodes, batch_scores in self._recurse_long(
                weights, first, last, forward
            ):
                scores[nodes] = batch_scores
        return scores

    def _recurse_long(
        self, weights: np.ndarray, first: int, last: int, forward: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nodes of one long sublattice and their forward or backward scores in bounded batches."""
        max_length = np.flatnonzero(self.arcs[:, first:last].max(axis=1) >= 0)[-1] + 1
        lengths = np.arange(max_length, 0, -1)[:, None]
        prev_scores = np.append(np.full(max_length - 1, _LOG_ZERO), 0)
        sublattice = (
            np.arange(first + 1, last + 1)
            if forward
            else np.arange(last - 1, first - 1, -1)
        )
        for nodes in np.array_split(
            sublattice, math.ceil(len(sublattice) / _NODE_BATCH_SIZE)
        ):
            arc_weights = weights[
                self.arcs[lengths - 1, nodes - lengths if forward else nodes]
            ]
            scores = _forward_in_blocks(prev_scores, np.maximum(arc_weights, _LOG_ZERO))
            prev_scores = scores[-max_length:]
            yield nodes, scores

    def _steps(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each offset from a sublattice boundary with the indices of the sublattices at least that long."""
        shortest_first = np.argsort(self.last - self.first, kind="stable")
        cumulative_counts = np.cumsum(np.bincount(self.last - self.first))
        for step in range(1, len(cumulative_counts)):
            yield step, shortest_first[cumulative_counts[step - 1] :]


def _forward_in_blocks(prev_scores: np.ndarray, arc_weights: np.ndarray) -> np.ndarray:
    """Continue the forward pass from `prev_scores`, given the incoming `arc_weights` of each new node.

    Each node has one weight for each of its `len(prev_scores)` predecessors. The recurrence is linear in its initial
    state, so all blocks are first evaluated together, once per predecessor, then chained with one sum per block.
    """
    max_length, count = arc_weights.shape
    width = math.isqrt(count - 1) + 1
    steps = (
        np.pad(arc_weights, ((0, 0), (0, width**2 - count)))
        .reshape(max_length, width, width)
        .transpose(2, 0, 1)
        .copy()
    )
    path_scores = np.full((max_length + width, max_length, width), _LOG_ZERO)
    path_scores[np.arange(max_length), np.arange(max_length)] = 0
    for step, weights in enumerate(steps):
        path_scores[max_length + step] = _log_sum_exp(
            path_scores[step : max_length + step] + weights[:, None]
        )
    scores = []
    for block in path_scores.T:
        block_scores = _log_sum_exp(block + prev_scores[:, None])
        prev_scores = block_scores[-max_length:]
        scores.append(block_scores[max_length:])
    return np.concatenate(scores)[:count]


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
