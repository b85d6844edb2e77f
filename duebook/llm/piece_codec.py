"""Shuffle-free SentencePiece encoding (by suffix-array matching) and decoding.

Words in a batch that miss the worker's cache are concatenated and indexed by a suffix array. Two
binary searches per piece find the range of its occurrences, which form the edges of a lattice. The
edges are sorted by position and relaxed for all words at once. Among the edges ending at a given
position, a unigram model keeps the one on the highest-scoring path, and a BPE model keeps the only
one that can follow the edge kept at its start. Both produce the same ids as the SentencePiece
library.
"""

import re
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from duebook.llm.arrays import lengths_to_offsets, ranges, run_starts
from duebook.llm.piece_model import SPACE_MARK, PieceModel
from duebook.llm.suffix_array import build_suffix_array
from duebook.llm.tasks import Columns, with_computed_columns
from duebook.llm.texts import Texts
from duebook.llm.word_cache import WordCache

# Bytes of text per lattice. A lattice uses roughly 300 times as much memory as its text.
_LATTICE_BYTES = 384 << 10
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece encoding of each full ``text``.

    Null text yields null and empty text yields an empty array. Rows are encoded independently.
    Ties between unigram paths are broken in favour of the longer last piece.
    """
    encoder = docs_df.sparkSession.sparkContext.broadcast(_Encoder(model))
    return with_computed_columns(
        docs_df, "text", lambda text: {"ids": encoder.value(text)}, "ids array<int>"
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``text`` column decoded from each row's ``ids``.

    A null array yields null. Control pieces decode to an empty string, null and out-of-vocabulary
    ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        df, "ids", partial(_decode_batch, broadcast_model), "text string"
    )


class _Encoder:
    def __init__(self, model: PieceModel):
        self._model, self._cache = model, WordCache()
        self._sizes = np.array([len(piece) for piece in model.spellings], np.int32)
        # Lower and upper bounds for a prefix search on each piece. 0xFF never occurs in UTF-8.
        self._lowest = np.array(model.spellings)
        width = self._lowest.itemsize
        self._highest = np.array(
            [piece.ljust(width, b"\xff") for piece in model.spellings]
        )

    def __call__(self, column: pa.Array) -> pa.Array:
        raw_texts = Texts.of(column).to_arrow().to_numpy(zero_copy_only=False)
        normalize = self._model.normalizer.normalize
        space_mark = SPACE_MARK.encode()
        normalized = [
            normalize(text).replace(space_mark, b" ") if text else b""
            for text in raw_texts
        ]
        texts = Texts.of(pa.array(normalized, pa.binary()))
        encoded = self._cache.encode(
            texts, self._model.safe_cuts(texts), self._encode_words
        )
        offsets = encoded.offsets.to_numpy()
        ids = encoded.values.to_numpy()
        if self._model.byte_ids is None:
            # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
            is_unknown = ids == self._model.unknown
            is_repeat = np.append(False, is_unknown) & np.append(is_unknown, False)
            is_repeat[offsets] = False
            offsets = lengths_to_offsets(~is_repeat)[offsets]
            ids = ids[~is_repeat[:-1]]
        return pa.ListArray.from_arrays(offsets, ids, mask=column.is_null())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = Texts.of(words).offsets
        lattice_ids = offsets[:-1] * (offsets[-1] // _LATTICE_BYTES + 1) // offsets[-1]
        bounds = [*run_starts(lattice_ids), len(words)]
        chunks = (Texts.of(words[start:end]) for start, end in pairwise(bounds))
        return pa.concat_arrays([self._segment(chunk) for chunk in chunks])

    def _segment(self, words: Texts) -> pa.ListArray:
        model = self._model
        starts, ends, ids = self._edges(words)
        path = _find_best_path(model, len(words.data), starts, ends, ids)
        starts = starts[path]
        ends = ends[path]
        ids = ids[path]
        if model.byte_ids is not None:
            counts = np.where(ids == model.unknown, ends - starts, 1)
            starts = ranges(starts, counts)
            ids = np.repeat(ids, counts)
            ids = np.where(
                ids == model.unknown, model.byte_ids[words.data[starts]], ids
            )
        return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), ids)

    def _edges(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of each piece within a word and each unknown character."""
        suffixes = build_suffix_array(words.data)
        width = self._lowest.itemsize
        padded = np.append(words.data, np.zeros(width, np.uint8))
        prefixes = (
            sliding_window_view(padded, width)[suffixes]
            .view(self._lowest.dtype)
            .ravel()
        )
        first_matches = np.searchsorted(prefixes, self._lowest)
        counts = np.searchsorted(prefixes, self._highest, "right") - first_matches

        starts = suffixes[ranges(first_matches, counts)]
        ends = starts + np.repeat(self._sizes, counts)
        ids = np.repeat(self._model.ids, counts)
        within_word = (
            ends <= np.repeat(words.offsets[1:].astype(np.int32), words.lengths)[starts]
        )
        starts = starts[within_word]
        ends = ends[within_word]
        ids = ids[within_word]

        char_starts = np.flatnonzero(words.character_starts())
        unknown_ends = np.zeros(len(words.data), np.int32)
        unknown_ends[char_starts] = np.append(char_starts[1:], len(words.data))
        unknown_ends[starts[unknown_ends[starts] == ends]] = 0
        unknown_starts = np.flatnonzero(unknown_ends).astype(np.int32)
        return (
            np.append(starts, unknown_starts),
            np.append(ends, unknown_ends[unknown_starts]),
            np.append(ids, np.full_like(unknown_starts, self._model.unknown)),
        )


def _find_best_path(
    model: PieceModel, size: int, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the best path's edge indices in order, processing independent segments in lockstep."""
    max_ends = np.zeros(size + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, ends)
    is_boundary = np.maximum.accumulate(max_ends) <= np.arange(size + 1)
    boundaries = np.flatnonzero(is_boundary)
    depths = (
        ends - np.repeat(boundaries[:-1].astype(np.int32), np.diff(boundaries))[starts]
    )
    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")

    backpointers = np.zeros(size + 1, np.int32)
    scores = np.full(size + 1, -np.inf)
    for group_start, group_end in pairwise(
        np.append(run_starts(depths[order]), len(order))
    ):
        edges = order[group_start:group_end]
        edge_starts = starts[edges]
        if model.merges:
            is_valid = is_boundary[edge_starts]
            is_valid[~is_valid] = model.merges.may_follow(
                ids[backpointers[edge_starts[~is_valid]]], ids[edges[~is_valid]]
            )
            edges = edges[is_valid]
        else:
            path_scores = (
                np.where(is_boundary[edge_starts], 0, scores[edge_starts])
                + model.scores[ids[edges]]
            )
            ranking = np.lexsort((edge_starts, -path_scores, ends[edges]))
            best_idx = ranking[run_starts(ends[edges[ranking]])]
            edges = edges[best_idx]
            scores[ends[edges]] = path_scores[best_idx]
        backpointers[ends[edges]] = edges

    on_path = np.zeros(size + 1, bool)
    positions = boundaries[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    return backpointers[on_path]


def _decode_batch(shared: Broadcast, column: pa.ListArray) -> Columns:
    model = shared.value
    ids = column.flatten().fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.scores)), ids, model.unknown)
    pieces = Texts.of(model.surfaces.take(ids))
    offsets = pieces.offsets[
        lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    ]
    starts, ends = offsets[:-1].copy(), offsets[1:]
    if model.adds_space:
        non_empty = starts < ends
        starts[non_empty] += model.spaced[ids[pieces.rows_at(starts[non_empty])]]
    texts = [_decode_utf8(pieces.data[start:end]) for start, end in zip(starts, ends)]
    return {"text": pc.if_else(column.is_valid(), pa.array(texts, pa.string()), None)}


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", str(data, "utf-8", "surrogateescape"))
