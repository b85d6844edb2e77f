"""Small vectorised building blocks for the work inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one (the SplitMix64 output function)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive 64-bit values, built up by doubling."""
    base = 0xD1342543DE82EF95
    if len(values) < width:
        return values[:0]
    hashes, done = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-done] * np.uint64(pow(base, done, 1 << 64)) + hashes[done:]
        done *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + values[done:]
            done += 1
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first position of every run in which all the ``keys`` stay the same."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans, which may overlap and be unordered."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.concatenate([[0], ends])[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Number the distinct values from 0, and give each element its value's number."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


class Groups:
    """The elements of equal ``keys``. Groups are numbered in the order of their keys."""

    def __init__(self, *keys: np.ndarray):
        self._order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
        ordered = [key[self._order] for key in keys]
        self._starts = run_starts(*ordered)
        self.keys = [key[self._starts] for key in ordered]
        self.sizes = np.diff(self._starts, append=len(self._order))

    def reduce(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """From a value per element to a value per group."""
        return combine.reduceat(values[self._order], self._starts)

    def spread(self, per_group: np.ndarray) -> np.ndarray:
        """From a value per group to a value per element."""
        values = np.empty(len(self._order), per_group.dtype)
        values[self._order] = np.repeat(per_group, self.sizes)
        return values
