"""Array representation of a SentencePiece model, and a validity check for adjacent BPE pieces."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from duebook.llm.arrays import splitmix64
from duebook.llm.texts import Texts

# SentencePiece's whitespace marker. Internally it is replaced by a plain, single-byte space.
SPACE_MARK = "▁"

_Piece = ModelProto.SentencePiece
# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10
_CACHE_BITS = 21


class PieceModel:
    """A unigram or BPE SentencePiece model loaded from ``path``.

    ``ids`` and ``spellings`` list the pieces that can appear in an encoding. ``scores``,
    ``surfaces`` (a piece's decoded bytes) and ``spaced`` (whether it starts with the whitespace
    marker) are indexed by piece id.
    """

    def __init__(self, path: str):
        model = ModelProto.FromString(Path(path).read_bytes())
        trainer_spec = model.trainer_spec
        pieces = model.pieces
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or any(
                piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in pieces
            )
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        self.normalizer = SentencePieceProcessor(model_file=path)
        self.adds_space = model.normalizer_spec.add_dummy_prefix
        self.unknown = self.normalizer.unk_id()
        fallback_ids = [
            self.normalizer.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.byte_ids = (
            np.array(fallback_ids, np.int32) if trainer_spec.byte_fallback else None
        )

        vocabulary = {
            piece.piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.type == _Piece.NORMAL
        }
        self.scores = np.array([piece.score for piece in pieces])
        self.scores[self.unknown] = (
            self.scores[[*vocabulary.values()]].min() - _UNKNOWN_PENALTY
        )
        self.surfaces = pa.array(
            [_get_surface_bytes(piece, trainer_spec) for piece in pieces], pa.binary()
        )
        self.spaced = np.array([piece.piece.startswith(SPACE_MARK) for piece in pieces])

        self.merges = None
        if trainer_spec.model_type == TrainerSpec.BPE:
            self.merges = Merges(vocabulary, self.scores)
            vocabulary = self.merges.reachable
        self.ids = np.array([*vocabulary.values()], np.int32)
        self.spellings = [piece.encode() for piece in vocabulary]
        self._adjacent = np.zeros(1 << 16, bool)
        self._adjacent[
            [a << 8 | b for piece in self.spellings for a, b in pairwise(piece)]
        ] = True

    def safe_cuts(self, texts: Texts) -> np.ndarray:
        """Return a mask of positions where the text can be split without changing its encoding.

        These are characters that no piece joins to the preceding byte, e.g. the space after a word.
        """
        split_mask = texts.character_starts()
        split_mask[1:] &= ~self._adjacent[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        return split_mask


class Merges:
    """The BPE merge sequence of each piece: highest-scoring pair first, leftmost on ties.

    A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
    encoding of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
    """

    def __init__(self, vocabulary: dict[str, int], scores: np.ndarray):
        self._size, self.reachable = len(scores), {}
        shape = self._size, max(map(len, vocabulary))
        # Indexed by piece and merge step: the first and last symbols, and the next merge's score.
        self._first, self._last = np.full((2, *shape), self._size, np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in vocabulary.items()
        }
        merge_scores = {self._pair(self._size, self._size): -np.inf}
        for piece, piece_id in vocabulary.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step] = vocabulary.get(symbols[0], self._size)
                self._last[piece_id, step] = vocabulary.get(symbols[-1], self._size)
                candidate_scores = [
                    piece_scores.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                if (best_score := max(candidate_scores, default=-np.inf)) == -np.inf:
                    break
                pos, self._next_score[piece_id, step] = (
                    candidate_scores.index(best_score),
                    best_score,
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
            for pos in range(1, len(piece)):
                if piece[:pos] in vocabulary and piece[pos:] in vocabulary:
                    pair_key = self._pair(
                        vocabulary[piece[:pos]], vocabulary[piece[pos:]]
                    )
                    merge_scores[pair_key] = piece_scores[piece]
        self._joins = np.array(sorted(merge_scores))
        self._join_scores = np.array(
            [merge_scores[pair_key] for pair_key in sorted(merge_scores)], np.float32
        )
        self._remembered = None

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces."""
        if self._remembered is None:
            self._remembered = np.full(1 << _CACHE_BITS, -1)
        pair_keys = self._pair(left.astype(np.int64), right)
        slots = (splitmix64(pair_keys) >> (64 - _CACHE_BITS)).view(np.int64)
        cache_entries = self._remembered[slots]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            cache_entries[misses] = (pair_keys[misses] << 1) | self._stay_apart(
                left[misses], right[misses]
            )
            self._remembered[slots[misses]] = cache_entries[misses]
        return cache_entries & 1 == 1

    def _pair(self, left, right):
        return left * (self._size + 1) + right

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no cross-boundary merge has priority."""
        is_valid = np.ones(len(left), bool)
        active_idx = np.arange(len(left))
        left, right = (
            piece_ids.astype(np.int64) * self._first.shape[1]
            for piece_ids in (left, right)
        )
        while len(active_idx):
            left_scores = self._next_score.take(left)
            right_scores = self._next_score.take(right)
            pair_keys = self._pair(
                self._last.take(left).astype(np.int64), self._first.take(right)
            )
            merge_idx = np.searchsorted(self._joins, pair_keys)
            cross_scores = np.where(
                self._joins[merge_idx] == pair_keys,
                self._join_scores[merge_idx],
                -np.inf,
            )
            is_merged = (cross_scores > left_scores) & (cross_scores >= right_scores)
            is_valid[active_idx[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            active_idx = active_idx[is_active]
            left, right = (left + (left_scores >= right_scores))[is_active], (
                right + (left_scores < right_scores)
            )[is_active]
        return is_valid


def _get_surface_bytes(piece: _Piece, trainer_spec: TrainerSpec) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    if piece.type == _Piece.UNKNOWN:
        return trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == _Piece.CONTROL
        else piece.piece.replace(SPACE_MARK, " ").encode()
    )
