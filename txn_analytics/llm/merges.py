"""Compatibility checks for adjacent pieces of a BPE model.

BPE greedily merges adjacent symbols, best-ranked pair first. The result is the only segmentation of a text in which
every piece, and every pair of adjacent pieces, is unchanged when re-encoded in isolation (van Antwerpen and Neubeck,
2024). Because this constraint is pairwise, a best-path search can enforce it.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class MergeOrder:
    """The sequence of BPE merges that builds each piece from its characters.

    Attributes:
        ranks: Rank of the next merge, per piece and step; infinite once the piece is fully merged.
        firsts: Id of the first symbol, per piece and step; -1 for entries not involved in merging.
        lasts: Same as ``firsts``, for the last symbol.
        pairs: The two symbol ids of every possible merge, packed into one integer.
        pair_ranks: Rank of each merge in ``pairs``, followed by an infinite sentinel for all other pairs.
        unreachable: Ids of pieces that BPE does not produce from their own characters.
    """

    ranks: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    unreachable: frozenset[int]

    @classmethod
    def of(
        cls, ids: Mapping[str, int], merge_ranks: Mapping[str, float], vocab_size: int
    ) -> "MergeOrder":
        """Build the merge tables from the ids and ranks of the mergeable pieces among ``vocab_size`` ids."""
        shape = (vocab_size + 1, max(map(len, ids)))
        unreachable = set()
        ranks, (firsts, lasts) = np.full(shape, np.inf, np.float32), np.full(
            (2, *shape), -1, np.int32
        )
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                firsts[piece_id, step], lasts[piece_id, step] = ids.get(
                    symbols[0], -1
                ), ids.get(symbols[-1], -1)
                candidate_ranks = [
                    merge_ranks.get(left + right, math.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_rank := min(candidate_ranks, default=math.inf)) == math.inf:
                    break
                ranks[piece_id, step], pos = best_rank, candidate_ranks.index(best_rank)
                symbols[pos] += symbols.pop(pos + 1)
            if len(symbols) > 1:
                unreachable.add(piece_id)
        splits = (
            (text[:pos], text[pos:]) for text in ids for pos in range(1, len(text))
        )
        merges = {
            ids[a] << 32 | ids[b]: merge_ranks[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        pair_ranks = np.array([*merges.values(), np.inf], np.float32)
        return cls(
            ranks,
            firsts,
            lasts,
            pd.Index(list(merges)),
            pair_ranks,
            frozenset(unreachable),
        )

    def keeps_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether both pieces of each pair are fully merged before any merge crosses their boundary."""
        compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            boundary_pairs = (
                self.lasts[left_idx].astype(np.int64) << 32 | self.firsts[right_idx]
            )
            boundary_rank = self.pair_ranks[self.pairs.get_indexer(boundary_pairs)]
            left_rank = self.ranks[left_idx]
            right_rank = self.ranks[right_idx]
            # Rank ties are broken by applying the leftmost merge first.
            compatible[active] = (left_rank <= boundary_rank) | (
                right_rank < boundary_rank
            )
            left_step[active] += left_rank <= right_rank
            right_step[active] += right_rank < left_rank
            active = active[
                compatible[active] & (np.minimum(left_rank, right_rank) < np.inf)
            ]
        return compatible
