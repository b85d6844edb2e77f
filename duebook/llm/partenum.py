"""Build shingle sets and PartEnum signatures. Any two similar sets share at least one signature.

Based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (VLDB 2006). Set sizes are
bucketed into bands so that similar sets fall in the same or adjacent bands, where they differ in at
most k features. The feature domain is split into more than k/2 partitions, so some partition has at
most one difference. Each partition has three parts, and each pair of parts yields a signature, so
both sets share the signature that excludes the differing part.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from duebook.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    ranges,
    rolling_hash,
    run_starts,
)
from duebook.llm.texts import Texts, Words

_NUM_PARTS = 3


@dataclass(frozen=True)
class Sets:
    """A batch of sorted sets of 64-bit features, stored in one flat array."""

    features: np.ndarray
    sizes: np.ndarray

    def only(self, mask: np.ndarray) -> "Sets":
        """Return a copy in which the sets not selected by ``mask`` are empty."""
        return Sets(self.features[np.repeat(mask, self.sizes)], self.sizes * mask)


def build_shingle_sets(texts: Texts, shingle_size: int) -> Sets:
    """Hash each text's distinct shingles of ``shingle_size`` words, ignoring ASCII case.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = Words(texts.lower())
    rows = np.arange(len(texts))
    row_starts = words.offsets[:-1] + rows * shingle_size
    padded_hashes = np.zeros(len(words) + len(rows) * shingle_size, np.uint64)
    padded_hashes[ranges(row_starts, words.counts)] = words.hashes()
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = splitmix64(
        rolling_hash(padded_hashes, shingle_size)[ranges(row_starts, shingle_counts)]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_idx = run_starts(np.repeat(rows, shingle_counts), hashes)
    return Sets(hashes[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets)))


class Signatures:
    """PartEnum signatures for a batch of sets at a given Jaccard ``threshold``.

    Each non-empty set gets two groups of signatures: one for its own size band and one for the
    next. ``hashes[i]`` belongs to set ``rows[i]``.
    """

    def __init__(self, sets: Sets, threshold: Fraction):
        max_sizes, max_distances = _compute_size_bands(threshold)
        non_empty_rows = np.flatnonzero(sets.sizes)
        base_bands = np.searchsorted(max_sizes, sets.sizes[non_empty_rows])
        bands = np.concatenate([base_bands, base_bands + 1])
        sizes = np.tile(sets.sizes[non_empty_rows], 2)
        self._allowed = max_distances[bands]
        # Use 25% more partitions than required so that ``needed`` can prune frequent signatures.
        self._counts = (self._allowed * 5 // 8 + 2) * _NUM_PARTS
        self._offsets = lengths_to_offsets(self._counts)

        features = np.tile(sets.features, 2)
        part_ids = (
            (features >> 33).view(np.int64) * np.repeat(self._counts, sizes)
        ) >> 31
        part_ids += np.repeat(self._offsets[:-1], sizes)
        part_starts = run_starts(part_ids)
        part_sums = np.zeros(self._offsets[-1], np.uint64)
        part_sums[part_ids[part_starts]] = np.add.reduceat(features, part_starts)
        leave_one_out_sums = (
            np.repeat(part_sums.reshape(-1, _NUM_PARTS).sum(axis=1), _NUM_PARTS)
            - part_sums
        )
        self.hashes = splitmix64(
            leave_one_out_sums + splitmix64(ranges(bands << 40, self._counts))
        )
        self.rows = np.repeat(np.tile(non_empty_rows, 2), self._counts)

    def needed(self, ranks: np.ndarray) -> np.ndarray:
        """Return a prefix-filter mask of signatures that could be a similar pair's first match.

        ``ranks`` must order signatures consistently across all sets. One unmatched signature
        implies one difference in its partition, and all being unmatched implies two. Any similar
        set must match before the implied differences exceed the allowed Hamming distance.
        """
        partition_ranks = ranks.reshape(-1, _NUM_PARTS)
        implied_diffs = np.zeros(len(ranks), np.int8)
        for part in (partition_ranks.argmin(axis=1), partition_ranks.argmax(axis=1)):
            implied_diffs[np.arange(0, len(ranks), _NUM_PARTS) + part] += 1
        group_ids = np.repeat(np.arange(len(self._counts)), self._counts)
        order = np.argsort((group_ids << 32) | ranks)
        cumulative_diffs = lengths_to_offsets(implied_diffs[order])
        prefix_mask = np.empty(len(ranks), bool)
        prefix_mask[order] = (
            cumulative_diffs[:-1]
            <= (cumulative_diffs[self._offsets[:-1]] + self._allowed)[group_ids]
        )
        return prefix_mask


def _compute_size_bands(threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's maximum set size and maximum Hamming distance between similar sets."""
    max_sizes = [0]
    while (min_size := max_sizes[-1] + 1) < 1 << 31:
        max_sizes.append(max(min_size // threshold, min_size + min_size // 16))
    max_sizes = [*max_sizes[1:], min_size // threshold]
    max_distances = [
        2 * size * (1 - threshold) // (1 + threshold) for size in max_sizes
    ]
    return np.array(max_sizes), np.array(max_distances)
