"""Suffix array and permuted longest common prefix (PLCP) array construction for one shard.

Uses SA-IS induced sorting (Nong, Zhang and Chan, 2009), which runs in linear time. A suffix is
*S-type* if it sorts before the next suffix and *L-type* otherwise. Once the leftmost S-type (LMS)
suffixes are sorted, one scan induces the order of the L-type suffixes and a second the S-type ones.
"""

import numpy as np

from duebook.llm.arrays import lengths_to_offsets, ranges, run_starts

# Minimum number of suffixes for which vectorized placement is faster than a scalar loop.
_MIN_VECTORIZED_SIZE = 96
_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix in sorted order. Symbols must be non-negative."""
    text = np.zeros(len(symbols) + 1, np.int32)
    text[:-1] = symbols
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in sorted order, by byte position.

    If both suffixes are preceded by the same byte, the value is reducible: it is the previous value
    minus one. Only the others need a comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (
        (data[:-1] == data[prev_suffix[1:] - 1])
        & (prev_suffix[1:] > 0)
        & (prev_suffix[1:] < size)
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix pair, increasing the stride as fewer pairs remain."""
    padded = np.append(data.astype(np.int16), np.int16(-1))
    max_lengths = len(data) - np.maximum(left, right)
    lengths, active, stride = (
        np.zeros(len(left), np.int64),
        np.flatnonzero(max_lengths),
        1,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        left_bytes, right_bytes = (
            padded.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = left_bytes != right_bytes
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = max(1, min(2 * stride, _COMPARISON_BATCH_SIZE // max(len(active), 1)))
    return lengths


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type)

    substring_order = sorter.induce(lms_positions)
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return sorter.induce(sorted_lms)


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring, in text order."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    same_length_idx = np.flatnonzero(~is_new_rank)[1:]
    for batch in np.array_split(
        same_length_idx, len(text) // _COMPARISON_BATCH_SIZE + 1
    ):
        positions = ranges(sorted_lms[batch], lengths[batch])
        prev_positions = positions + np.repeat(
            sorted_lms[batch - 1] - sorted_lms[batch], lengths[batch]
        )
        mismatches = text[positions] != text[prev_positions]
        is_new_rank[batch] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(lengths[batch])[:-1]
        )
    by_position[sorted_lms] = np.cumsum(is_new_rank)
    return by_position[lms_positions]


class _InducedSorter:
    """Induces the order of all suffixes of a text from the order of its LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._sizes = np.bincount(text)
        max_symbol = len(self._sizes) - 1
        # Use int16 where possible so that NumPy applies linear-time radix sort.
        self._text = text = text.astype(
            np.int16 if max_symbol < 1 << 15 else np.int32, copy=False
        )
        # The S-type scan reuses the L-type scan with slots and symbols reversed.
        self._larger_before = np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1)
        self._smaller_before = np.insert(
            np.where(is_s_type, max_symbol - text, -1)[:-1], 0, -1
        )

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        slots = np.zeros(len(self._text), np.int32)
        symbols = self._text[lms_positions]
        tails = np.cumsum(self._sizes) - np.bincount(
            symbols, minlength=len(self._sizes)
        )
        _append_to_buckets(slots, tails, symbols, lms_positions)
        _induce_predecessors(slots, self._sizes, self._larger_before)
        slots = slots[::-1].copy()
        _induce_predecessors(slots, self._sizes[::-1], self._smaller_before)
        return slots[::-1].copy()


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append each suffix to its symbol's bucket, preserving input order."""
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    starts = run_starts(symbols)
    buckets = symbols[starts]
    counts = np.concatenate([starts, [len(symbols)]])[1:] - starts
    slots[(heads[buckets] - starts).repeat(counts) + np.arange(len(symbols))] = (
        suffixes[order]
    )
    heads[buckets] += counts


def _induce_predecessors(
    slots: np.ndarray, bucket_sizes: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan the slots and append each suffix's predecessor to its ``predecessor_buckets`` bucket."""
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    heads = bucket_offsets[:-1].copy()
    slots_view = memoryview(slots)
    heads_view = memoryview(heads)
    buckets_view = memoryview(predecessor_buckets)

    def scan_scalar(start: int, end: int) -> int:
        for suffix in slots_view[start:end]:
            if (bucket := buckets_view[suffix]) >= 0:
                head = heads_view[bucket]
                slots_view[head] = suffix - 1
                heads_view[bucket] = head + 1
        return end

    def scan_vectorized(start: int, end: int) -> int:
        suffixes = slots[start:end]
        buckets = predecessor_buckets[suffixes]
        has_bucket = buckets >= 0
        _append_to_buckets(slots, heads, buckets[has_bucket], suffixes[has_bucket] - 1)
        return end

    def scan_finalized_range(start: int, end: int) -> int:
        return (
            scan_vectorized(start, end)
            if end - start >= _MIN_VECTORIZED_SIZE
            else scan_scalar(start, end)
        )

    cursor = 0
    for bucket in np.flatnonzero(bucket_sizes >= _MIN_VECTORIZED_SIZE).tolist():
        cursor = scan_scalar(cursor, int(bucket_offsets[bucket]))
        while cursor < heads_view[bucket]:
            cursor = scan_finalized_range(cursor, heads_view[bucket])
        cursor = scan_finalized_range(cursor, int(bucket_offsets[bucket + 1]))
    scan_scalar(cursor, len(slots))
