"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.texts import Texts

_CACHE_BYTES = 32 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """A size-limited, per-worker cache of token ids by word.

    Entries are never evicted, since frequent words tend to be among the first seen.
    """

    def __init__(self):
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        texts: Texts,
        split_mask: np.ndarray,
        encode_words: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return each text's token ids, starting a new word at each byte set in ``split_mask``."""
        bounds = np.append(split_mask, True)
        bounds[texts.offsets] = True
        bounds = np.flatnonzero(bounds)
        words = Texts(texts.data, bounds).to_arrow().dictionary_encode()

        # Build the hash table on the smaller side (the batch) and probe it with the cached words.
        hits = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = words.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        all_ids = (
            pa.concat_arrays([self._ids, encode_words(misses)])
            if len(misses)
            else self._ids
        )
        if self._words.nbytes + misses.nbytes + all_ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), all_ids

        ids = all_ids.take(cache_idx[words.indices.to_numpy()])
        offsets = ids.offsets.take(np.searchsorted(bounds, texts.offsets))
        return pa.ListArray.from_arrays(offsets, ids.values)
