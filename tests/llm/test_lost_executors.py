"""Test that operators return the same rows when Spark recomputes lost shuffle output."""

import numpy as np
import pytest

from duebook.llm.jaccard_join import JaccardJoin
from duebook.llm.line_dedup import remove_repeated_lines
from duebook.llm.neighbours import NeighbourIndex
from duebook.llm.packing import pack_documents
from duebook.llm.queries import PACKING_VOCABULARY, url_verdicts
from duebook.llm.suffix_dedup import remove_repeated_strings
from duebook.llm.window_dedup import remove_repeated_windows
from duebook.llm.word_cache import resolve_tokenizer_path
from duebook.sizing import create_local_df
from tests.llm.corpora import (
    documents,
    assert_same_rows,
    generate_duplicate_corpus,
    with_edge_case_ids,
)
from tests.support import losing_shuffles

BLOCK_BYTES = 30_000
OPERATORS = {
    "lines": lambda df: remove_repeated_lines(df, batches=2),
    "windows": lambda df: remove_repeated_windows(df, block_bytes=BLOCK_BYTES),
    "strings": lambda df: remove_repeated_strings(df, block_bytes=BLOCK_BYTES),
    "components": lambda df: JaccardJoin(df, block_bytes=BLOCK_BYTES).components(),
    "packing": lambda df: pack_documents(
        df, resolve_tokenizer_path(PACKING_VOCABULARY)
    ),
}


def assert_survives_shuffle_loss(spark, build_df) -> None:
    expected = list(map(tuple, build_df().collect()))
    assert expected
    with losing_shuffles(spark):
        assert_same_rows(build_df(), expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_document_operators_recover_from_shuffle_loss(spark, name):
    rows = with_edge_case_ids(generate_duplicate_corpus(11))
    assert_survives_shuffle_loss(spark, lambda: OPERATORS[name](documents(spark, rows)))


def test_url_filter_recovers_from_shuffle_loss(spark, data_dir):
    assert_survives_shuffle_loss(
        spark, lambda: url_verdicts(spark, str(data_dir / "sf0.001"))
    )


def test_neighbour_search_recovers_from_shuffle_loss(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(200, 8)).tolist()))
    vectors_df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    assert_survives_shuffle_loss(
        spark, lambda: NeighbourIndex(vectors_df).search(vectors_df, k=3, probes=2)
    )
