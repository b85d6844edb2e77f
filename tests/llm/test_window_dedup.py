import hashlib
import random

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.window_dedup import count_min_estimates, remove_repeated_windows
from tests.llm.corpora import (
    documents,
    prose,
    rank,
    assert_same_rows,
    generate_duplicate_corpus,
    with_skewed_row,
    with_conflicting_columns,
    with_edge_case_ids,
    split_words,
)


def brute_force(rows, width):
    """Yield each row's ID, word count, removed word count and kept words joined by spaces."""
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    min_ranks = {}
    for doc_id, words in sorted(tokenized, key=lambda row: -rank(row[0])):
        for i in range(len(words) - width + 1):
            min_ranks[words[i : i + width]] = rank(doc_id)
    for doc_id, words in tokenized:
        removed_indices = set()
        for i in range(len(words) - width + 1):
            if min_ranks[words[i : i + width]] < rank(doc_id):
                removed_indices.update(range(i, i + width))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_text


def check(spark, rows, width, block_bytes):
    actual = remove_repeated_windows(
        documents(spark, rows), width, block_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in actual
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, width), key=repr)


@pytest.mark.parametrize("width", [1, 50, 20_000])
def test_count_min_sketch_never_underestimates(width):
    codes = np.random.default_rng(0).integers(0, 20_000, 5000).astype(np.uint32)
    exact_counts = np.bincount(codes)[codes]
    estimates = count_min_estimates(codes, np.ones(len(codes), np.uint8), width)
    assert (estimates >= exact_counts).all()
    assert width < len(codes) or (estimates == exact_counts).mean() > 0.95


@pytest.mark.parametrize(
    "width, block_bytes", [(13, 1 << 22), (13, 3000), (2, 20_000), (1, 9000)]
)
def test_matches_brute_force(spark, as_if_large, width, block_bytes):
    check(
        spark, with_edge_case_ids(generate_duplicate_corpus(width)), width, block_bytes
    )


def test_handles_skewed_row_across_blocks(spark):
    check(spark, with_skewed_row(generate_duplicate_corpus(4)), 13, 8000)


def test_handles_text_larger_than_block_size(spark):
    long_text = prose(random.Random(2), 40_000)
    check(
        spark,
        [
            (1, long_text[-200:]),
            (2, long_text),
            (3, f"start {long_text[5000:90_000]} end"),
        ],
        13,
        8000,
    )


def test_preserves_whitespace_of_kept_words(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, " x\n\na\tb  c y\nz a b c"), (3, None)]
    )
    result_df = remove_repeated_windows(docs_df, width=3).select("doc_id", "text")
    assert_same_rows(result_df, [(1, "a b c"), (2, " x\n\ny\nz "), (3, None)])


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df, internal_columns = with_conflicting_columns(
        documents(spark, [(1, "a b"), (2, "a b c")]), "n_words"
    )
    rows = remove_repeated_windows(docs_df, width=2).orderBy("doc_id").collect()
    assert [(row.n_words, row.text) for row in rows] == [(2, "a b"), (3, "c")]
    assert [rows[0][name] for name in internal_columns] == internal_columns
    assert remove_repeated_windows(docs_df.limit(0)).count() == 0


def test_query_hashes_kept_words_and_scans_documents_once(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = (
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*r[:3], hashlib.sha256(r[3].encode()).hexdigest())
        for r in brute_force(rows, 13)
    ]
    result_df = queries.substring_dedup(spark, folder)
    assert_same_rows(result_df, expected)
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet") == 1
