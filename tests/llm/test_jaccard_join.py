import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from duebook.llm.partenum import Sets, Signatures
from tests.llm.corpora import (
    mutate_text,
    ascii_lower,
    documents,
    prose,
    assert_same_rows,
    generate_duplicate_corpus,
    with_skewed_row,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(rows, width, percent):
    shingle_sets = sorted((doc_id, shingles(text, width)) for doc_id, text in rows)
    return {
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap >= percent * len(shingles_a | shingles_b)
    }


def brute_force(rows, width, percent):
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in find_similar_pairs(rows, width, percent):
        if (min_id := min(component_ids[a], component_ids[b])) != (
            max_id := max(component_ids[a], component_ids[b])
        ):
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_similarity_threshold_share_a_required_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 70), *rng.integers(70, 3000, 40)]:
        features = rng.integers(0, 1 << 64, union_size, np.uint64)
        n_differing = union_size * (100 - percent) // 100
        n_only_in_a = rng.choice([0, n_differing // 2, n_differing])
        a = np.sort(features[n_differing - n_only_in_a :])
        b = np.sort(features[: union_size - n_only_in_a])
        sets = Sets(np.append(a, b), np.array([len(a), len(b)]))
        signatures = Signatures(sets, Fraction(percent, 100))
        # Use the worst-case ordering, in which unshared signatures sort first.
        _, signature_ids, counts = np.unique(
            signatures.hashes, return_inverse=True, return_counts=True
        )
        is_required = signatures.needed(
            counts[signature_ids] * len(counts) + signature_ids
        )
        assert set(signature_ids[is_required & (signatures.rows == 0)]) & set(
            signature_ids[is_required & (signatures.rows == 1)]
        )


@pytest.mark.parametrize(
    "width, percent, block_bytes", [(5, 80, 1 << 22), (2, 40, 9000)]
)
def test_components_and_pairs_match_brute_force(spark, width, percent, block_bytes):
    rows = generate_duplicate_corpus(width)
    join = JaccardJoin(documents(spark, rows), width, percent / 100, block_bytes)
    assert_same_rows(
        join.components().drop("representative"), brute_force(rows, width, percent)
    )

    representative_ids = {row.representative for row in join.membership().collect()}
    expected = find_similar_pairs(
        [row for row in rows if row[0] in representative_ids], width, percent
    )
    assert_same_rows(join.pairs().select("a", "b"), list(expected))


def test_large_near_duplicate_cluster_around_threshold_matches_brute_force(
    spark, as_if_large
):
    rng = random.Random(3)
    text = prose(rng, 150)
    rows = [
        (n, mutate_text(rng, text, rng.choice([1, 2, 2, 3, 5]))) for n in range(260)
    ]
    rows += [(300 + n, prose(random.Random(4), 9000) + " tail" * n) for n in range(2)]
    result_df = JaccardJoin(
        documents(spark, rows), 3, 0.9, block_bytes=300_000
    ).components()
    assert_same_rows(result_df.drop("representative"), brute_force(rows, 3, 90))


def test_row_duplicated_across_blocks_is_compared_once(spark, as_if_large):
    rows = with_skewed_row(generate_duplicate_corpus(4))
    rows.append((1000, rows[-1][1] + " more"))
    join = JaccardJoin(documents(spark, rows), block_bytes=8000)
    assert_same_rows(join.components().drop("representative"), brute_force(rows, 5, 80))
    assert join._members.groupBy("doc_id", "cell").count().where("count > 1").isEmpty()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "A b"),
        (2, "a  B"),
        (2, "a  B"),
        (None, "a b"),
        (3, None),
        (4, " "),
        (5, "a b c"),
    ]
    docs_df, conflicting_cols = with_conflicting_columns(
        documents(spark, rows), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", conflicting_cols[0]),
        [(n, conflicting_cols[0]) for n in (1, None, 3, 4, 5)],
    )
    assert JaccardJoin(docs_df.limit(0)).components().count() == 0


def test_query_matches_brute_force(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    rows = (
        spark.read.parquet(f"{dataset_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.jaccard_components(spark, dataset_dir).drop("representative")
    assert_same_rows(result_df, brute_force(rows, 3, 90))
