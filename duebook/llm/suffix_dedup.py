"""Exact substring deduplication across documents, using one suffix array per shard.

A suffix array finds every duplicate within its text (Lee et al., 2022), so the main task is to
co-locate equal substrings in one shard without replicating the corpus many times:

1. Each window of the minimum length gets an *anchor* (a minimizer): its short substring with the
   smallest hash. Equal windows have equal anchors, so a window whose anchor occurs in no other
   document does not need to be shuffled.
2. Each shared anchor gets a shard key (``home``): the first page of text on which it occurs. Most
   anchors in a copied passage therefore share a key, and the passage is shuffled as one piece.
   To limit skew, a frequent anchor gets its own key, and a very frequent one is keyed per window.
3. Keys are grouped into shards. In a shard's suffix array, adjacent entries with a long enough
   common prefix are occurrences of one substring. Only those in its earliest document are kept.

Hashes are used only for partitioning; equality is always checked on the actual bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from duebook.llm.arrays import (
    Groups,
    spans_to_mask,
    splitmix64,
    lengths_to_offsets,
    ranges,
    rolling_hash,
    run_starts,
)
from duebook.llm.blocks import (
    MESSAGE_SCHEMA,
    BlockResponses,
    Block,
    Blocks,
    pack_messages,
    build_records,
)
from duebook.llm.suffix_array import build_plcp_array, build_suffix_array
from duebook.llm.tasks import BATCH_BYTES, Columns, map_groups
from duebook.llm.texts import Texts

MIN_BYTES = 50

_PAGE_BYTES = 8 << 10
_CACHED_BYTES = 32 << 10
# An anchor is frequent (a hot key) once its text exceeds this fraction of a block.
_HOT_KEY_FRACTION = 1 / 512

_ANCHOR_STATS_DTYPE = np.dtype(
    [("code", "<u4"), ("page", "<u2"), ("bytes", "<u4"), ("shared", "?")]
)
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])
# Sentinel shard assignments for an anchor. Page-based shard keys start at ``_FIRST_PAGE``.
_UNSHARED, _FREQUENT, _VERY_FREQUENT, _FIRST_PAGE = range(4)

_PASSAGE_SCHEMA = (
    "home long, block int, doc_id long, text binary, starts array<int>, ends array<int>"
)
_RESULT_SCHEMA = (
    "text string, kept_bytes binary, removed array<struct<start: long, end: long>>, "
    "n_bytes long, n_removed long"
)


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove each ``min_bytes`` substring that also occurs in a document with a smaller ``doc_id``.

    Returns the rows of ``docs`` with ``n_bytes`` (original size), ``n_removed``, the maximal
    ``removed`` byte spans and ``kept_bytes``. A span may split a multi-byte character, so ``text``
    is ``kept_bytes`` without partial characters. Matches are found on the original input and never
    cross document boundaries.

    Null texts stay null and count as zero bytes. Texts are never truncated, and those shorter than
    ``min_bytes`` are unchanged. Rows with the same ``doc_id`` are not deduplicated against each
    other, and rows with a null ``doc_id`` are ordered last.
    """
    blocks = Blocks(docs, block_bytes)
    emit_stats = partial(_emit_anchor_stats, min_bytes)
    assign_shards = partial(_assign_shards, block_bytes)
    homes = blocks.ask(emit_stats, _ANCHOR_STATS_DTYPE, assign_shards, np.dtype("<i8"))
    passages = blocks.apply(
        partial(_extract_candidate_passages, min_bytes), _PASSAGE_SCHEMA, homes
    )
    spans = map_groups(
        passages,
        "home",
        partial(_find_duplicate_spans, min_bytes),
        MESSAGE_SCHEMA,
        block_bytes // 2,
    )
    return blocks.extend(
        _remove_spans, _RESULT_SCHEMA, BlockResponses(spans, _SPAN_DTYPE)
    )


class _Segments:
    """Runs of consecutive windows in a block that share the same anchor."""

    def __init__(self, block: Block, min_bytes: int):
        texts = block.texts
        anchors = _compute_anchors(texts.data, min_bytes)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)]
        is_run_start[texts.offsets[texts.offsets < len(anchors)]] = True
        starts = np.flatnonzero(is_run_start)
        rows = texts.rows_at(starts)
        next_start = np.append(starts, len(anchors))[1:]
        counts = (
            np.minimum(next_start, texts.offsets[rows + 1] - min_bytes + 1) - starts
        )
        has_windows = counts > 0
        self.starts = starts[has_windows]
        self.counts = counts[has_windows]
        self.rows = rows[has_windows]
        self.addresses = block.address(splitmix64(anchors[self.starts]))
        self.by_anchor = Groups(self.addresses)


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the minimum hash of the half-length substrings in each ``min_bytes`` window."""
    width = (min_bytes + 1) // 2
    byte_hashes = splitmix64(np.arange(256))
    hashes_per_window = min_bytes - width + 1
    anchors = np.empty(max(len(data) - min_bytes + 1, 0), np.uint64)
    for start in range(0, len(anchors), _CACHED_BYTES):
        chunk = data[start : start + _CACHED_BYTES + min_bytes - 1]
        min_hashes = rolling_hash(byte_hashes[chunk], width)
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[start : start + _CACHED_BYTES] = min_hashes
    return anchors


def _emit_anchor_stats(min_bytes: int, block: Block) -> tuple[np.ndarray, Columns]:
    segments = _Segments(block, min_bytes)
    by_anchor = segments.by_anchor
    rows = segments.rows
    return by_anchor.keys[0], {
        "page": (by_anchor.reduce(np.minimum, segments.starts) // _PAGE_BYTES).astype(
            np.uint16
        ),
        "bytes": np.minimum(
            by_anchor.reduce(np.add, segments.counts + min_bytes - 1), (1 << 32) - 1
        ),
        "shared": by_anchor.reduce(np.minimum, rows)
        < by_anchor.reduce(np.maximum, rows),
    }


def _assign_shards(
    block_bytes: int, sightings: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    by_anchor = Groups(sightings["code"])
    is_shared = (by_anchor.sizes > 1) | by_anchor.reduce(
        np.logical_or, sightings["shared"]
    )
    total_bytes = by_anchor.reduce(np.add, sightings["bytes"].astype(np.int64))
    first_page = by_anchor.reduce(
        np.minimum, (blocks.astype(np.int64) << 16) | sightings["page"]
    )
    conditions = [
        ~is_shared,
        total_bytes > block_bytes,
        total_bytes > block_bytes * _HOT_KEY_FRACTION,
    ]
    homes = np.select(
        conditions, [_UNSHARED, _VERY_FREQUENT, _FREQUENT], _FIRST_PAGE + first_page
    )
    return by_anchor.spread(homes)


def _extract_candidate_passages(
    min_bytes: int, block: Block, homes: np.ndarray
) -> Columns:
    """Return a block's distinct candidate passages with their spans in their earliest document.

    Copies in the block's later documents are known duplicates. Their spans are not routed by
    anchor: however many there are, they are emitted in a single extra row with null text.
    """
    starts, homes, passages = _split_by_shard(block, min_bytes, homes)
    passage_ids = passages.indices.to_numpy()
    order = np.lexsort((passage_ids, homes))
    starts = starts[order]
    homes = homes[order]
    passage_ids = passage_ids[order]
    ends = starts + Texts.of(passages.dictionary).lengths[passage_ids]
    doc_ids = block.doc_ids[block.texts.rows_at(starts)]
    group_starts = run_starts(homes, passage_ids)
    in_first_doc = doc_ids == np.repeat(
        doc_ids[group_starts], np.diff(group_starts, append=len(starts))
    )
    duplicate_spans = block.texts.runs(
        spans_to_mask(len(block.texts.data), starts[~in_first_doc], ends[~in_first_doc])
    )
    offsets = np.append(
        lengths_to_offsets(in_first_doc)[group_starts],
        in_first_doc.sum() + np.array([0, len(duplicate_spans[0])]),
    )

    texts = passages.dictionary.take(passage_ids[group_starts])
    homes = homes[group_starts]
    is_very_frequent = homes == _VERY_FREQUENT
    windows = texts.filter(is_very_frequent).to_numpy(zero_copy_only=False)
    homes[is_very_frequent] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, windows), np.uint64
    ).view(np.int64)
    return {
        "home": np.append(homes, _FIRST_PAGE + (block.number << 16)),
        "block": np.full(len(group_starts) + 1, block.number),
        "doc_id": np.append(doc_ids[group_starts], 0),
        "text": pa.concat_arrays([texts, pa.nulls(1, texts.type)]),
        "starts": pa.ListArray.from_arrays(
            offsets, np.append(starts[in_first_doc], duplicate_spans[0])
        ),
        "ends": pa.ListArray.from_arrays(
            offsets, np.append(ends[in_first_doc], duplicate_spans[1])
        ),
    }


def _split_by_shard(
    block: Block, min_bytes: int, homes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return the start, shard key and text of each run of windows with the same key.

    Windows with a very frequent anchor are emitted individually.
    """
    segments = _Segments(block, min_bytes)
    data = block.texts.data
    assignments = segments.by_anchor.spread(homes)
    homes = np.where(
        assignments == _FREQUENT, ~segments.addresses.view(np.int64), assignments
    )
    group_starts = run_starts(homes, segments.rows)
    starts = segments.starts[group_starts]
    counts = np.add.reduceat(segments.counts, group_starts)
    homes = homes[group_starts]

    is_very_frequent = homes == _VERY_FREQUENT
    is_whole_run = ~is_very_frequent & (homes != _UNSHARED)
    text = data.tobytes()
    ends = starts + counts + min_bytes - 1
    runs = [
        text[start:end]
        for start, end in zip(
            starts[is_whole_run].tolist(), ends[is_whole_run].tolist()
        )
    ]
    passages = [pa.array(runs, pa.binary()).dictionary_encode()]
    window_starts = ranges(starts[is_very_frequent], counts[is_very_frequent])
    for offset in range(0, len(window_starts), _CACHED_BYTES):
        windows = sliding_window_view(data, min_bytes)[
            window_starts[offset : offset + _CACHED_BYTES]
        ]
        windows = Texts(windows.ravel(), np.arange(len(windows) + 1) * min_bytes)
        passages.append(windows.to_arrow().dictionary_encode())
    homes = np.append(homes[is_whole_run], np.full_like(window_starts, _VERY_FREQUENT))
    return (
        np.append(starts[is_whole_run], window_starts),
        homes,
        pa.concat_arrays(passages),
    )


def _find_duplicate_spans(min_bytes: int, shard: pa.Table) -> Columns:
    """Find a shard's spans that occur in an earlier document and pack them into block messages."""
    encoded = shard["text"].combine_chunks().dictionary_encode()
    texts = Texts.of(encoded.dictionary)
    passage_ids = encoded.indices.fill_null(-1).to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    is_first = passage_ids >= 0
    first_doc_ids = Groups(passage_ids[is_first]).reduce(np.minimum, doc_ids[is_first])
    is_first &= doc_ids == np.append(first_doc_ids, 0)[passage_ids]
    match_starts, match_ends = texts.runs(
        _mark_duplicate_bytes(texts, first_doc_ids, min_bytes)
    )
    match_offsets = np.searchsorted(match_starts, texts.offsets)

    # Remove only the matched spans from a passage's earliest document, and all of it elsewhere.
    starts, ends = (shard[name].combine_chunks() for name in ("starts", "ends"))
    rows = starts.value_parent_indices().to_numpy()
    starts = starts.flatten().to_numpy()
    ends = ends.flatten().to_numpy()
    in_first_doc = is_first[rows]
    passage_ids = passage_ids[rows[in_first_doc]]
    blocks = shard["block"].to_numpy()[rows]
    counts = np.diff(match_offsets)[passage_ids]
    match_idx = ranges(match_offsets[passage_ids], counts)
    shift = np.repeat(starts[in_first_doc] - texts.offsets[passage_ids], counts)
    spans = build_records(
        _SPAN_DTYPE,
        start=np.append(match_starts[match_idx] + shift, starts[~in_first_doc]),
        end=np.append(match_ends[match_idx] + shift, ends[~in_first_doc]),
    )
    target_blocks = np.append(
        np.repeat(blocks[in_first_doc], counts), blocks[~in_first_doc]
    )
    order = np.argsort(target_blocks, kind="stable")
    return pack_messages(target_blocks[order], 0, spans[order])


def _mark_duplicate_bytes(
    texts: Texts, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a mask of the bytes in windows that also occur in a text with a smaller id."""
    suffix_array = build_suffix_array(texts.data)
    lcp = build_plcp_array(texts.data, suffix_array)[suffix_array]
    # Document rank per position, or the sentinel ``len(texts)`` where no full window starts.
    ranks = np.repeat(
        np.searchsorted(np.sort(doc_ids), doc_ids).astype(np.int32), texts.lengths
    )
    tail_positions = ranges(
        texts.offsets[1:] - min_bytes + 1, np.full(len(texts), min_bytes - 1)
    )
    ranks[tail_positions] = len(texts)
    ranks = ranks[suffix_array]
    group_starts = np.flatnonzero(lcp < min_bytes)
    min_ranks = np.repeat(
        np.minimum.reduceat(ranks, group_starts),
        np.diff(group_starts, append=len(ranks)),
    )
    is_duplicate = np.zeros(len(ranks), bool)
    is_duplicate[suffix_array[(min_ranks < ranks) & (ranks < len(texts))]] = True
    starts, ends = texts.runs(is_duplicate)
    return spans_to_mask(len(ranks), starts, ends + min_bytes - 1)


def _remove_spans(block: Block, spans: np.ndarray) -> Columns:
    texts = block.texts
    is_removed = spans_to_mask(len(texts.data), spans["start"], spans["end"])
    starts, ends = texts.runs(is_removed)
    doc_offsets = texts.offsets[texts.rows_at(starts)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    deduped_texts = texts.only(~is_removed)
    return {
        "text": block.edited(
            texts.only(~_expand_to_character_boundaries(texts, starts, ends))
        ),
        "kept_bytes": deduped_texts.to_arrow(),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(starts, texts.offsets), removed_spans
        ),
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - deduped_texts.lengths,
    }


def _expand_to_character_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a byte mask of the spans expanded to whole UTF-8 characters (up to 4 bytes each)."""
    is_continuation = np.append(~texts.character_starts(), False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return spans_to_mask(len(texts.data), starts, ends)
