"""Load a SentencePiece vocabulary as a unigram language model."""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from txn_analytics.llm.merges import MergeOrder

DEFAULT_MODEL = "piece_bpe_32k.model"
# Log probabilities are quantized to integer multiples of this unit, so their sums are exact in any order.
SCORE_UNIT = 2.0**-20
# Sentinel id for the positions before a text's first piece and after its last.
NO_PIECE = -1
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_FALLBACK_PENALTY = 10


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored as UTF-8 bytes, with byte fallback for input that no piece covers.

    Attributes:
        surfaces: The UTF-8 bytes of each piece id.
        scores: The log probability of each id, in multiples of ``SCORE_UNIT``.
        is_fallback: Boolean mask of the ids that are not regular pieces.
        joins: Byte adjacency matrix; ``[a, b]`` is true if any piece has byte ``b`` directly after ``a``.
        reach: The maximum piece length, in characters.
        steps: Transitions of a trie of reversed pieces, used to find the pieces ending at an offset. The root is
            state 0. From state ``s``, byte ``b`` leads to the position of ``256 * s + b`` in this index, plus one.
        piece_at: The piece id matched at each trie state, or ``NO_PIECE``.
        merges: The merge order of a BPE model, which rules out most pairs of adjacent pieces.
    """

    surfaces: pa.LargeBinaryArray
    scores: np.ndarray
    is_fallback: np.ndarray
    joins: np.ndarray
    reach: int
    steps: pd.Index
    piece_at: np.ndarray
    merges: MergeOrder | None

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the id pairs that can be adjacent in the model's output."""
        left_ids, right_ids = np.broadcast_arrays(left_ids, right_ids)
        if not self.merges:
            return np.ones(left_ids.shape, bool)
        return self.merges.keeps_apart(left_ids.ravel(), right_ids.ravel()).reshape(
            left_ids.shape
        )


def load_vocabulary(
    model_file: str | None = None, follow_merges: bool = True
) -> Vocabulary:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in the TOKENIZER_DIR directory.

    A unigram model provides log probabilities. A BPE model only ranks its pieces, so probabilities are assigned
    by Zipf's law, and ``follow_merges`` allows only adjacent pieces that BPE would leave unmerged. In both cases
    the most likely segmentation matches the SentencePiece library's, except that texts are not normalized and
    literal space markers are preserved, which keeps encoding reversible. Executors do not need the file.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(len(model))
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    surfaces = [_piece_to_bytes(model, piece_id) for piece_id in ids]

    log_probs, merges = (
        np.array([model.get_score(piece_id) for piece_id in regular_ids]),
        None,
    )
    if (log_probs == log_probs.round()).all():
        if follow_merges:
            pieces = [surfaces[piece_id].decode() for piece_id in regular_ids]
            merges = MergeOrder.of(
                dict(zip(pieces, regular_ids)),
                dict(zip(pieces, (-log_probs).tolist())),
                len(ids),
            )
        zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
        log_probs = np.log(zipf_weights / zipf_weights.sum())
    scores = np.full(len(ids), log_probs.min() - _FALLBACK_PENALTY)
    scores[regular_ids] = log_probs

    surface_to_id = {
        bytes([byte]): model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
    }
    surface_to_id |= {
        surfaces[piece_id]: piece_id
        for piece_id in regular_ids
        if not merges or piece_id not in merges.unreachable
    }
    byte_adjacency = np.zeros((256, 256), bool)
    transitions = {}
    state_to_id = {}
    for surface, piece_id in surface_to_id.items():
        state = 0
        for byte in reversed(surface):
            state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
        state_to_id[state] = piece_id
        for pair in zip(surface, surface[1:]):
            byte_adjacency[pair] = True
    return Vocabulary(
        surfaces=pa.array(surfaces, pa.large_binary()),
        scores=np.rint(scores / SCORE_UNIT).astype(np.int64),
        is_fallback=~np.isin(ids, regular_ids),
        joins=byte_adjacency,
        reach=max(len(surfaces[piece_id].decode()) for piece_id in regular_ids),
        steps=pd.Index(list(transitions)),
        piece_at=np.array(
            [state_to_id.get(state, NO_PIECE) for state in range(len(transitions) + 1)],
            np.int32,
        ),
        merges=merges,
    )


def _piece_to_bytes(
    model: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    if model.is_control(piece_id):
        return b""
    if model.is_unknown(piece_id):
        return "\N{REPLACEMENT CHARACTER}".encode()
    piece = model.id_to_piece(piece_id)
    return (
        bytes([int(piece.strip("<>"), 16)])
        if model.is_byte(piece_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )
