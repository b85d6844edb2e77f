import hashlib
import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.suffix_array import build_plcp_array, build_suffix_array
from duebook.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    documents,
    prose,
    rank,
    assert_same_rows,
    generate_duplicate_corpus,
    with_skewed_row,
    with_conflicting_columns,
    with_edge_case_ids,
)


def brute_force(rows, width):
    """Yield each row's ID, byte count, removed byte count, removed span count and kept bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_ranks = {}
    for doc_id, data in sorted(encoded, key=lambda row: -rank(row[0])):
        substrings = (data[i : i + width] for i in range(len(data) - width + 1))
        min_ranks.update(dict.fromkeys(substrings, rank(doc_id)))
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if min_ranks[data[i : i + width]] < rank(doc_id):
                mask[i : i + width] = b"\1" * width
        kept_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        yield doc_id, len(data), sum(mask), sum(
            removed for removed, _ in groupby(mask)
        ), kept_bytes


def check(spark, rows, width, block_bytes):
    result_df = remove_repeated_strings(documents(spark, rows), width, block_bytes)
    columns = "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
    assert_same_rows(result_df.selectExpr(*columns), list(brute_force(rows, width)))


@pytest.mark.parametrize("alphabet", [1, 2, 3, 256])
@pytest.mark.parametrize(
    "size, repeats", [(0, 1), (1, 1), (2, 1), (900, 1), (130, 7), (3, 200)]
)
def test_suffix_and_plcp_arrays_match_naive_sort(alphabet, size, repeats):
    data = np.tile(
        np.random.default_rng(size).integers(0, alphabet, size, np.uint8), repeats
    )
    text = data.tobytes()
    order = sorted(range(len(text)), key=lambda i: text[i:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(order)
    ]

    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == order
    assert (
        build_plcp_array(data, suffixes)[suffixes].tolist()
        == [0, *lcp_lengths][: len(text)]
    )


@pytest.mark.parametrize(
    "width, block_bytes", [(50, 1 << 22), (50, 4000), (9, 30_000), (1, 9000)]
)
def test_matches_brute_force(spark, width, block_bytes):
    check(
        spark, with_edge_case_ids(generate_duplicate_corpus(width)), width, block_bytes
    )


def test_deduplicates_frequent_passage_in_varying_contexts(spark, as_if_large):
    rng = random.Random(1)
    passage = prose(rng, 12)
    rows = [
        (n, prose(rng, 2) + passage[rng.randrange(30) :] + prose(rng, 2))
        for n in range(900)
    ]
    check(spark, rows, 50, 20_000)


def test_handles_skewed_row_across_blocks(spark):
    check(spark, with_skewed_row(generate_duplicate_corpus(4)), 50, 8000)


def test_handles_text_larger_than_block_size(spark):
    long_text = prose(random.Random(2), 20_000)
    check(
        spark,
        [
            (1, long_text[-70:]),
            (2, long_text),
            (3, f"start {long_text[5000:90_000]} end"),
        ],
        50,
        8000,
    )


def test_handles_long_periodic_texts(spark):
    check(
        spark,
        [(1, "word " * 30_000), (2, "a word " + "word " * 20_000 + "more")],
        50,
        8000,
    )


def test_drops_partially_removed_multibyte_characters(spark):
    shared = "0123456789" * 5
    docs_df = documents(spark, [(1, f"{shared}é"), (2, f"ab{shared}è!"), (3, None)])
    first, second, third = remove_repeated_strings(docs_df).orderBy("doc_id").collect()
    assert (first.text, first.removed) == (f"{shared}é", [])
    assert (second.text, second.kept_bytes, second.removed) == (
        "ab!",
        b"ab\xa8!",
        [(2, 53)],
    )
    assert (third.text, third.n_bytes) == (None, 0)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df, internal_columns = with_conflicting_columns(
        documents(spark, [(1, "x" * 60), (2, "x" * 50)]), "n_bytes"
    )
    rows = remove_repeated_strings(docs_df).orderBy("doc_id").collect()
    assert [(row.n_bytes, row.n_removed, row.meta.tags) for row in rows] == [
        (60, 0, [1]),
        (50, 50, [1]),
    ]
    assert [rows[0][name] for name in internal_columns] == internal_columns
    assert remove_repeated_strings(docs_df.limit(0)).count() == 0


def test_query_hashes_kept_bytes(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = (
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in brute_force(rows, 50)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, folder), expected)
