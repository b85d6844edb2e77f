"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from duebook.llm.texts import Texts
from duebook.llm.word_cache import WordCache

# The character that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "Ġ"


class TokenEncoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Byte-level tokenizers run once per distinct word, except on texts containing an added token.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._cache = WordCache()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        has_wordlike_token = any(
            re.fullmatch(" ?[A-Za-z]*", token) for token in self._added
        )
        self._by_word = _is_byte_level(self._tokenizer) and not has_wordlike_token

    def __call__(self, texts: Texts) -> pa.ListArray:
        by_word = np.full(len(texts), self._by_word)
        for token in self._added:
            by_word &= ~pc.match_substring(texts.to_arrow(), token).to_numpy(
                zero_copy_only=False
            )
        split_mask = _find_token_starts(texts) & np.repeat(by_word, texts.lengths)
        return self._cache.encode(texts, split_mask, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        model = self._tokenizer.model
        encode = self._tokenizer.encode
        # Letters after an optional space need no pre-tokenisation; skipping it halves the cost.
        is_plain = pc.and_(
            pc.match_substring_regex(words, r"^ ?[A-Za-z]+\z"), self._by_word
        )
        inputs = pc.if_else(
            is_plain, pc.replace_substring(words, " ", _SPACE_SYMBOL), words
        )
        ids = [
            (
                [token.id for token in model.tokenize(word.decode())]
                if plain
                else encode(word.decode(errors="replace"), add_special_tokens=False).ids
            )
            for word, plain in zip(
                *(array.to_numpy(False) for array in (inputs, is_plain))
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _find_token_starts(texts: Texts) -> np.ndarray:
    """Return a mask of bytes where a byte-level tokenizer is guaranteed to start a new token."""
    letters = texts.lower().between("a", "z")
    visible = texts.between("!", "~")
    spaces = texts.data == ord(" ")
    starts = np.zeros(len(texts.data), bool)
    starts[1:] = letters[:-1] & visible[1:] & ~letters[1:]
    starts[1:] |= visible[:-1] & texts.white_space()[1:]
    starts[:-1] |= spaces[:-1] & letters[1:]
    starts[2:] |= visible[:-2] & (texts.data[1:-1] == ord("\n")) & letters[2:]
    return starts


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tok = tokenizer.pre_tokenizer
    standard = (
        isinstance(pre_tok, ByteLevel)
        and pre_tok.use_regex
        and not pre_tok.add_prefix_space
    )
    return standard and tokenizer.normalizer is None
