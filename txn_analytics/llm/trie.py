"""Batched Viterbi segmentation of words into pieces, computed once per shared prefix."""

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txn_analytics.llm.texts import get_bytes_and_offsets, sizes_to_offsets
from txn_analytics.llm.vocabulary import NO_PIECE, Vocabulary

# An edge's index within its node is packed into this many low bits, below its score.
_CHOICE_BITS = 10
# Penalties that outweigh any score: for byte fallback where a piece is available, and for a disallowed transition.
_LAST_RESORT, _FORBIDDEN = -(1 << 60), -(1 << 61)


class _LatticeEdges(NamedTuple):
    """The piece and predecessor node of each incoming edge. ``firsts`` holds the offset of each node's edges."""

    piece: np.ndarray
    before: np.ndarray
    firsts: np.ndarray


class Trie:
    """A trie of words, with nodes numbered in breadth-first order from the root, 0.

    Each node holds the Viterbi state of its prefix: the forward score of the best segmentation, its number of pieces,
    and its first and last piece. Ties go to the longest last piece. ``terminals`` holds the node at which each word
    ends.
    """

    def __init__(self, words: pa.LargeBinaryArray, vocabulary: Vocabulary) -> None:
        order = pc.sort_indices(words).to_numpy()
        data, offsets = get_bytes_and_offsets(words.take(order))
        node_pos, depths = self._insert(data, offsets)
        rank = np.argsort(order)
        self._starts = offsets[rank]
        self.terminals = self.nodes(np.arange(len(words)), np.diff(offsets)[rank])
        self._run_forward(
            self._edges(data, node_pos, depths, vocabulary), depths, vocabulary
        )

    def nodes(self, word_idx: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the node for the first ``length`` bytes of each given word."""
        return np.where(
            length > 0, self._node_at[self._starts[word_idx] + length - 1], 0
        )

    def pieces(self) -> pa.LargeListArray:
        """Return the piece ids of each word's best segmentation by backtracking from its terminal node."""
        bounds = sizes_to_offsets(self.counts[self.terminals])
        ids = np.empty(bounds[-1], np.int32)
        nodes = self.terminals
        ends = bounds[1:]
        while nodes.any():
            nodes, ends = nodes[nodes > 0], ends[nodes > 0] - 1
            ids[ends], nodes = self.last_pieces[nodes], self._before[nodes]
        return pa.LargeListArray.from_arrays(bounds, ids)

    def _insert(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign a node to every byte of the sorted words, and return each node's first byte position and depth."""
        lengths = np.diff(offsets)
        word_idx = np.repeat(np.arange(len(lengths)), lengths)
        pos = np.arange(len(data))
        depth = pos - offsets[word_idx] + 1
        # In sorted order, a word adds nodes starting at the first byte that differs from the previous word.
        prev_length = np.append(0, lengths)[word_idx]
        differs = (depth > prev_length) | (data != data[pos - prev_length])
        adds_node = np.maximum.accumulate(np.where(differs, word_idx, -1)) == word_idx
        by_level = np.argsort(depth, kind="stable")
        self._node_at = np.zeros(len(data) + 1, np.int32)
        self._node_at[by_level] = np.cumsum(adds_node[by_level])
        node_pos = by_level[adds_node[by_level]]
        return np.append(-1, node_pos), np.append(0, depth[node_pos])

    def _edges(
        self,
        data: np.ndarray,
        node_pos: np.ndarray,
        depths: np.ndarray,
        vocabulary: Vocabulary,
    ) -> _LatticeEdges:
        """Build the lattice by scanning all prefixes backwards at once, while they match a suffix of some piece."""
        matches = [np.array([[0], [NO_PIECE], [0]], np.int32)]
        active = np.arange(1, len(node_pos), dtype=np.int32)
        state = np.zeros(len(node_pos) - 1, np.int64)
        for length in count(1):
            state = (
                vocabulary.steps.get_indexer(
                    256 * state + data[node_pos[active] - length + 1]
                )
                + 1
            )
            piece = vocabulary.piece_at[state]
            end_node = active[piece >= 0]
            prev_node = np.where(
                depths[end_node] > length, self._node_at[node_pos[end_node] - length], 0
            )
            matches.append((end_node, piece[piece >= 0], prev_node))
            can_extend = (state > 0) & (depths[active] > length)
            if not can_extend.any():
                break
            active = active[can_extend]
            state = state[can_extend]
        end_node, piece, prev_node = map(np.concatenate, zip(*matches))
        order = np.argsort(end_node, kind="stable")
        return _LatticeEdges(
            piece[order], prev_node[order], sizes_to_offsets(np.bincount(end_node))
        )

    def _run_forward(
        self, edges: _LatticeEdges, depths: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        piece, prev_node, edge_offsets = edges
        penalties, penalty_offsets = _compute_edge_penalties(edges, vocabulary)
        edge_scores = (
            (vocabulary.scores << _CHOICE_BITS) + _LAST_RESORT * vocabulary.is_fallback
        )[piece]
        edge_scores += np.arange(len(piece)) - np.repeat(
            edge_offsets[:-1], np.diff(edge_offsets)
        )
        self.scores, self.counts, choices = np.zeros((3, len(depths)), np.int64)
        self.first_pieces = np.full(len(depths), NO_PIECE)
        for start, stop in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            level, incoming = slice(start, stop), slice(
                edge_offsets[start], edge_offsets[stop]
            )
            packed = (self.scores[prev_node[incoming]] << _CHOICE_BITS) + edge_scores[
                incoming
            ]
            packed += penalties[
                penalty_offsets[incoming] + choices[prev_node[incoming]]
            ]
            choices[level] = np.maximum.reduceat(
                packed, edge_offsets[level] - incoming.start
            ) % (1 << _CHOICE_BITS)
            last_piece, source = (
                column[edge_offsets[level] + choices[level]]
                for column in (piece, prev_node)
            )
            self.scores[level] = self.scores[source] + vocabulary.scores[last_piece]
            self.counts[level] = self.counts[source] + 1
            self.first_pieces[level] = np.where(
                source, self.first_pieces[source], last_piece
            )
        self.last_pieces, self._before = (
            piece[edge_offsets[:-1] + choices],
            prev_node[edge_offsets[:-1] + choices],
        )


def _compute_edge_penalties(
    edges: _LatticeEdges, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat table of transition penalties per edge and predecessor choice, and each edge's offset into it.

    A node's longest incoming piece determines all its choices, so edges share entries if they have the same piece and
    their predecessors have the same longest piece.
    """
    piece, prev_node, edge_offsets = edges
    longest_piece = piece[edge_offsets[1:] - 1].astype(np.int64)
    group = (
        pa.array(longest_piece[prev_node] << 32 | piece)
        .dictionary_encode()
        .indices.to_numpy()
    )
    examples = np.empty(group.max() + 1, np.int64)
    examples[group] = np.arange(len(group))
    sizes = np.diff(edge_offsets)[prev_node[examples]]
    offsets = sizes_to_offsets(sizes)
    prev_edges = np.arange(offsets[-1]) + np.repeat(
        edge_offsets[prev_node[examples]] - offsets[:-1], sizes
    )
    return (
        _FORBIDDEN
        * ~vocabulary.may_follow(piece[prev_edges], np.repeat(piece[examples], sizes)),
        offsets[group],
    )
