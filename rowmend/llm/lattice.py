"""Vectorized forward-backward computation over all segmentations of words into vocabulary pieces.

Results are exact for words of any length. Sums are computed in log space wherever a double could underflow, and
a word too long for one lattice is scored in overlapping windows, each initialized from the previous window's sums.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowmend.llm.arrays import (
    expand_group_indices,
    flatten_strings,
    counts_to_offsets,
    ranges,
    iter_slices,
)

MIN_PROBABILITY = 1e-9

# With piece probabilities of at least MIN_PROBABILITY, paths up to this length can skip slow log-space arithmetic.
_BYTES_WITHOUT_UNDERFLOW = 32
_CELLS_PER_BATCH = 1 << 18


class PieceTrie:
    """A trie of byte strings. Node 1 is the root, and node 0 means no match."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes = {b"": 1}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes) + 1)
        self.n_pieces = len(pieces)
        self.max_length = max(map(len, pieces))
        self.piece_at = np.full(len(nodes) + 1, -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._links = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix],
            np.int32,
        )

    def transitions(self) -> np.ndarray:
        """Build the transition table, indexed by ``node * 256 + byte``. Too large to serialize, so tasks build it."""
        table = np.zeros(
            len(self.piece_at) * 256, np.min_scalar_type(len(self.piece_at))
        )
        table[self._links] = np.arange(2, len(self.piece_at))
        return table


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries, and edges are piece occurrences.

    Every single byte must be a piece.
    """

    def __init__(
        self,
        trie: PieceTrie,
        transitions: np.ndarray,
        data: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self._lengths, (self._words, self._places) = lengths, expand_group_indices(
            lengths + 1
        )
        self.word_ends = counts_to_offsets(lengths + 1)[1:] - 1
        # 0xFF is invalid in UTF-8, so no piece contains it after its first byte and matches stop at the end of a word.
        padded = np.full(len(self._places), 0xFF, np.uint8)
        starts = ranges(self.word_ends - lengths, lengths)
        padded[starts] = data
        trie_nodes = np.ones(len(starts), np.intp)
        edges = []
        while len(starts):
            trie_nodes = transitions[trie_nodes * 256 + padded[starts + len(edges)]]
            active = np.flatnonzero(trie_nodes)
            starts = starts[active]
            trie_nodes = trie_nodes[active].astype(np.intp)
            pieces = trie.piece_at[trie_nodes]
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                (starts[matches], starts[matches] + len(edges) + 1, pieces[matches])
            )
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*edges))

    def forward(
        self, probabilities: np.ndarray, known: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the forward log probability of each node for each column of ``probabilities``.

        When scoring a window of a single word, ``known`` holds the precomputed values of the leading nodes.
        """
        return _compute_path_log_probs(
            self._places, self._starts, self._ends, self._pieces, probabilities, known
        )

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count in the weighted words using the forward-backward algorithm."""
        log_alpha = self.forward(probabilities[:, None])[:, 0]
        remaining_bytes = self._lengths[self._words] - self._places
        log_beta = _compute_path_log_probs(
            remaining_bytes,
            self._ends,
            self._starts,
            self._pieces,
            probabilities[:, None],
            None,
        )[:, 0]
        word_idx = self._words[self._starts]
        edge_factors = np.exp(
            log_alpha[self._starts]
            + log_beta[self._ends]
            - log_alpha[self.word_ends][word_idx]
        )
        return (
            np.bincount(
                self._pieces, edge_factors * weights[word_idx], len(probabilities)
            )
            * probabilities
        )


def word_log_likelihoods(
    trie: PieceTrie,
    transitions: np.ndarray,
    words: pa.Array,
    probabilities: np.ndarray,
    batch_cells: int = _CELLS_PER_BATCH,
) -> np.ndarray:
    """Return each word's log-likelihood per column of ``probabilities``, computing ``batch_cells`` sums at a time."""
    log_likelihoods = np.zeros((len(words), probabilities.shape[1]))
    overlap = trie.max_length
    batch_bytes = max(batch_cells // probabilities.shape[1], overlap)
    for word_idx, data, lengths in _batch_words_by_length(words, batch_bytes):
        lattice = Lattice(
            trie, transitions, data[:batch_bytes], np.minimum(lengths, batch_bytes)
        )
        log_alpha = lattice.forward(probabilities)
        for start in range(batch_bytes, len(data), batch_bytes):
            window = data[start - overlap : start + batch_bytes]
            lattice = Lattice(trie, transitions, window, np.array([len(window)]))
            log_alpha = lattice.forward(probabilities, known=log_alpha[-overlap - 1 :])
        log_likelihoods[word_idx] = log_alpha[lattice.word_ends]
    return log_likelihoods


def expected_piece_counts(
    trie: PieceTrie,
    transitions: np.ndarray,
    words: pa.Array,
    probabilities: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each piece's expected count in the weighted words."""
    counts = np.zeros(len(probabilities))
    for word_idx, data, lengths in _batch_words_by_length(words, _CELLS_PER_BATCH):
        counts += Lattice(trie, transitions, data, lengths).expected_counts(
            probabilities, weights[word_idx]
        )
    return counts


def _batch_words_by_length(
    words: pa.Array, batch_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (indices, bytes, lengths) for batches of similar-length words, each prefixed with a space."""
    data, offsets = flatten_strings(pc.utf8_replace_slice(words, 0, 0, " "))
    order = np.argsort(np.diff(offsets), kind="stable")
    lengths = np.diff(offsets)[order]
    for batch in iter_slices(lengths, batch_bytes):
        yield order[batch], data[
            ranges(offsets[order[batch]], lengths[batch])
        ], lengths[batch]


def _compute_path_log_probs(
    positions: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    pieces: np.ndarray,
    probabilities: np.ndarray,
    known: np.ndarray | None,
) -> np.ndarray:
    """Return each node's total log probability over all paths from position 0, vectorized across words per position."""
    node_offsets = counts_to_offsets(np.bincount(positions))
    rank = np.empty(len(positions), np.intp)
    rank[
        np.argsort(
            positions.astype(np.min_scalar_type(len(node_offsets))), kind="stable"
        )
    ] = np.arange(len(positions))
    # Preserve edge order within each node so that a word's sums do not depend on the other words in the batch.
    order = np.sort(rank[targets] << 32 | np.arange(len(targets))) & 0xFFFFFFFF
    edge_offsets = counts_to_offsets(
        np.bincount(rank[targets], minlength=len(positions))
    )
    sources = rank[sources[order]]
    weights = probabilities.take(pieces[order], 0)

    use_log_space = known is not None or positions.max() > _BYTES_WITHOUT_UNDERFLOW
    mul_op, add_op, weights = (
        (np.add, np.logaddexp, np.log(weights))
        if use_log_space
        else (np.multiply, np.add, weights)
    )
    sums = np.full((len(positions), weights.shape[1]), mul_op.identity, float)
    if known is not None:
        sums[: len(known)] = known
    for start, end in pairwise(
        node_offsets[1 if known is None else len(known) :].tolist()
    ):
        in_edges = slice(edge_offsets[start], edge_offsets[end])
        path_scores = mul_op(sums.take(sources[in_edges], 0), weights[in_edges])
        sums[start:end] = add_op.reduceat(
            path_scores, edge_offsets[start:end] - in_edges.start
        )
    return (sums if use_log_space else np.log(sums)).take(rank, 0)
