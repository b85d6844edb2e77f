"""Vectorised text and word operations on a batch of texts stored in one byte array."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length, translate, when

from duebook.llm.arrays import splitmix64, lengths_to_offsets, ranges

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    fast_path = when(length(text) == octet_length(text), F.lower(text))
    return fast_path.otherwise(translate(text, ascii_uppercase, ascii_lowercase))


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        counts = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        counts[non_empty] = np.add.reduceat(
            mask, self.offsets[:-1][non_empty], dtype=np.int32
        )
        return counts

    def only(self, mask: np.ndarray) -> "Texts":
        """Filter each text to the bytes selected by ``mask``."""
        return Texts(self.data[mask], lengths_to_offsets(self.count(mask)))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of maximal runs in ``mask``, split at text boundaries."""
        in_run = np.zeros(len(mask) + 1, bool)
        in_run[1:-1] = mask[1:] & mask[:-1]
        in_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~in_run[:-1]),
            np.flatnonzero(mask & ~in_run[1:]) + 1,
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def white_space(self) -> np.ndarray:
        """Return a mask of the ``WHITE_SPACE`` bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def character_starts(self) -> np.ndarray:
        """Return a mask of the leading byte of each code point."""
        return self.data & 0xC0 != 0x80

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | (self.between("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert the texts to an Arrow binary or string array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self), buffers)


class Words:
    """The words in a batch of texts, split on ``WHITE_SPACE``.

    Word ``k`` is ``texts.data[starts[k]:ends[k]]``. Text ``i`` has ``counts[i]`` words, starting
    at word index ``offsets[i]``.
    """

    def __init__(self, texts: Texts):
        self.texts = texts
        self.in_word = ~texts.white_space()
        self.starts, self.ends = texts.runs(self.in_word)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. The ids are only comparable within this batch."""
        words = Texts(
            self.texts.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        return words.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches.

        The hash sums the word's eight-byte chunks, each mixed with its distance from the end.
        """
        padded = np.append(self.texts.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return splitmix64(
                (uint64_view[starts] << unused_bits) + splitmix64(remaining)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, counts)
        offsets = 8 * ranges(np.ones_like(long_idx), counts)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.offsets])
