"""Per-document text statistics used by the quality filters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.llm.arrays import spans_to_mask, dense_ids
from duebook.llm.tasks import Columns, with_computed_columns
from duebook.llm.texts import Texts, Words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns, computed over the full ``text``, and a ``base_failed`` flag.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words in
    a trigram that repeats within the text. Capital, digit and punctuation counts are ASCII only.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of labels. A null
    or empty text scores 0 on every measure and therefore fails. Rows are processed independently.
    """
    measured = with_computed_columns(
        docs, "text", _measure_batch, ", ".join(f"{name} long" for name in MEASURES)
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    return measured.withColumn("base_failed", failed)


def _measure_batch(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words = Words(texts)
    is_upper = texts.between("A", "Z")
    is_digit = texts.between("0", "9")
    is_punctuation = texts.between("!", "~") & ~(
        is_upper | is_digit | texts.between("a", "z")
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(words.in_word & texts.character_starts()),
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == byte for byte in SYMBOLS])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.count(_mark_repeated_trigrams(words)),
        "n_lines": n_lines,
        "n_capitals": texts.count(is_upper),
        "n_digits": texts.count(is_digit),
        "n_punctuation": texts.count(is_punctuation),
    }


def _count_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    split = pc.split_pattern(texts.to_arrow(), b"\n")
    lines = Texts.of(split.flatten())
    non_blank = lines.count(~lines.white_space()) > 0
    rows = split.value_parent_indices().to_numpy()[non_blank]
    line_ids = split.flatten().dictionary_encode().indices.to_numpy()[non_blank]
    distinct = np.unique((rows << 32) | line_ids) >> 32
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )


def _mark_repeated_trigrams(words: Words) -> np.ndarray:
    word_ids = words.ids()
    starts, prefixes = words.windows(3)
    # Start each prefix at the text index, extend it one word at a time, and prune unique windows.
    for offset in range(3):
        prefixes = dense_ids((prefixes << 32) | word_ids[starts + offset])
        is_repeated = np.bincount(prefixes)[prefixes] > 1
        starts = starts[is_repeated]
        prefixes = prefixes[is_repeated]
    return spans_to_mask(len(words), starts, starts + 3)
