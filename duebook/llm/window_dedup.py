"""Deduplicate word windows (n-grams) across documents, using a count-min sketch as a prefilter.

Most windows occur only once and do not need to be grouped. The first pass sketches each block's
window counts and merges the sketches (Cormode and Muthukrishnan, 2005). The merged sketch grows
with the corpus, so it stays sharded and is never broadcast. The second pass groups only windows
with an estimated count of at least two. Count-min never underestimates, so no duplicate is missed.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from duebook.llm.arrays import Groups, spans_to_mask, splitmix64, rolling_hash
from duebook.llm.blocks import (
    FINGERPRINT_DTYPE,
    Block,
    Blocks,
    min_doc_id_per_fingerprint,
)
from duebook.llm.tasks import BATCH_BYTES, Columns
from duebook.llm.texts import Words

WINDOW_WORDS = 13

# Block sketches are sparse: each entry is a code identifying one counter per row, and an increment.
_INCREMENT_DTYPE = np.dtype([("code", "<u4"), ("count", "u1")])
_SKETCH_ROWS = 3
_COUNTERS_PER_WINDOW = 4
_FLAG_DTYPE = np.dtype(bool)


def remove_repeated_windows(
    docs: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every ``width``-word window that also occurs in a document with a smaller ``doc_id``.

    Returns ``docs`` with the deduplicated ``text``, ``n_words`` (before removal) and ``n_removed``.
    Words are removed with their trailing whitespace; all other whitespace is preserved. Windows
    are taken from the original text and compared by fingerprints of at least 96 bits.

    A null text stays null and has no words. Texts are never truncated, and those shorter than a
    window are unchanged. Rows that share a ``doc_id`` are not deduplicated against each other, and
    rows with a null ``doc_id`` are ordered last.
    """
    blocks = Blocks(docs, block_bytes)
    is_candidate = blocks.ask(
        partial(_emit_sketch_increments, width),
        _INCREMENT_DTYPE,
        _flag_candidate_duplicates,
        _FLAG_DTYPE,
    )
    seen_before = blocks.ask(
        partial(_emit_window_fingerprints, width),
        FINGERPRINT_DTYPE,
        _is_in_earlier_doc,
        _FLAG_DTYPE,
        is_candidate,
    )
    schema = "text string, n_words long, n_removed long"
    return blocks.extend(
        partial(_remove_duplicate_words, width), schema, is_candidate, seen_before
    )


def count_min_estimates(
    codes: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Estimate each code's total count with a count-min sketch of ``width`` counters per row."""
    estimates = np.full(len(codes), np.inf)
    for row in range(_SKETCH_ROWS):
        hashes = splitmix64(codes.astype(np.uint64) | np.uint64(row << 32)) >> 32
        buckets = ((hashes * np.uint64(width)) >> 32).view(np.int64)
        np.minimum(
            estimates, np.bincount(buckets, counts, width)[buckets], out=estimates
        )
    return estimates


class _Windows:
    """A block's windows, grouped by their address in the sketch."""

    def __init__(self, block: Block, width: int):
        self._block, self._width = block, width
        self.words = Words(block.texts)
        self._word_hashes = self.words.hashes()
        self._starts, self._rows = self.words.windows(width)
        self._addresses = block.address(
            splitmix64(rolling_hash(self._word_hashes, width)[self._starts])
        )
        self.cells = Groups(self._addresses)

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, Groups]:
        """Return start indices, doc ids and fingerprint groups of windows passing the prefilter."""
        is_candidate = self.cells.spread(repeated)
        starts = self._starts[is_candidate]
        check_hashes = rolling_hash(splitmix64(self._word_hashes), self._width)[starts]
        doc_ids = self._block.doc_ids[self._rows[is_candidate]]
        return starts, doc_ids, Groups(self._addresses[is_candidate], check_hashes)


def _emit_sketch_increments(width: int, block: Block) -> tuple[np.ndarray, Columns]:
    cells = _Windows(block, width).cells
    return cells.keys[0], {"count": np.minimum(cells.sizes, 2)}


def _flag_candidate_duplicates(
    increments: np.ndarray, senders: np.ndarray
) -> np.ndarray:
    width = _COUNTERS_PER_WINDOW * len(increments)
    return count_min_estimates(increments["code"], increments["count"], width) >= 2


def _emit_window_fingerprints(
    width: int, block: Block, repeated: np.ndarray
) -> tuple[np.ndarray, Columns]:
    _, doc_ids, groups = _Windows(block, width).candidates(repeated)
    addresses, check_hashes = groups.keys
    return addresses, {
        "check": check_hashes,
        "doc_id": groups.reduce(np.minimum, doc_ids),
    }


def _is_in_earlier_doc(claims: np.ndarray, senders: np.ndarray) -> np.ndarray:
    return min_doc_id_per_fingerprint(claims, senders) < claims["doc_id"]


def _remove_duplicate_words(
    width: int, block: Block, repeated: np.ndarray, taken: np.ndarray
) -> Columns:
    windows = _Windows(block, width)
    starts, doc_ids, groups = windows.candidates(repeated)
    is_dup = groups.spread(taken) | (
        doc_ids > groups.spread(groups.reduce(np.minimum, doc_ids))
    )
    words, texts = windows.words, block.texts
    is_removed = spans_to_mask(len(words), starts[is_dup], starts[is_dup] + width)

    next_word_starts = np.append(words.starts, len(texts.data))[1:]
    ends = np.minimum(next_word_starts, np.repeat(texts.offsets[1:], words.counts))
    keep_mask = ~spans_to_mask(
        len(texts.data), words.starts[is_removed], ends[is_removed]
    )
    return {
        "text": block.edited(texts.only(keep_mask)),
        "n_words": words.counts,
        "n_removed": words.count(is_removed),
    }
