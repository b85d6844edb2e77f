"""Tests for shared operators against plain Python, and with a hot key on a third of the rows."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from duebook import sizing
from duebook.functions.ordering import descending_text_key
from duebook.operators.components import connected_components
from duebook.operators.groups import (
    find_duplicate_candidates,
    with_group_aggregates,
    with_rank_by_count,
)
from duebook.operators.lookup import Lookup, attach, attach_repeating
from duebook.operators.numbering import number_rows
from duebook.sizing import create_local_df
from duebook.sources.scratch import materialize
from tests.support import (
    evaluate,
    executed_plan,
    largest_partition_share,
    collect_sorted_rows,
)

ROWS, KEYS = 30_000, 1000


def skewed_key(row_id: int, hot_key: int | None) -> int | None:
    return hot_key if row_id % 3 == 0 else row_id % KEYS


def create_skewed_df(spark, hot_key: int | None = 7):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % KEYS)
    return spark.range(ROWS).withColumn("key", key)


@pytest.mark.parametrize("hot", [7, None, -1], ids=["matched", "null", "unmatched"])
def test_shuffle_join_spreads_hot_key_across_partitions(spark, as_if_large, hot):
    lookup_df = spark.range(KEYS).selectExpr("id AS key", "id * 2 AS value")
    joined_df = attach(
        create_skewed_df(spark, hot), Lookup(lookup_df, "key"), spread_by=("id",)
    )
    values = {key: key * 2 for key in range(KEYS)}
    assert collect_sorted_rows(joined_df, "id", "value") == [
        (n, values.get(skewed_key(n, hot))) for n in range(ROWS)
    ]
    plain_join_df = create_skewed_df(spark, hot).join(lookup_df, "key", "left")
    assert (
        largest_partition_share(joined_df)
        < 0.3
        < largest_partition_share(plain_join_df)
    )


def test_join_strategy_depends_on_broadcast_threshold(spark, settings, as_if_large):
    def get_plan(threshold_bytes: int) -> str:
        settings({sizing.BROADCAST_BYTES_SETTING: threshold_bytes})
        lookup = Lookup(spark.range(KEYS).toDF("key"), "key", mandatory=True)
        return executed_plan(attach(create_skewed_df(spark), lookup, spread_by=("id",)))

    assert "Exchange hashpartitioning" not in get_plan(8 * KEYS)
    assert "ShuffledHashJoin" in get_plan(8 * KEYS - 1)
    assert "SortMergeJoin" in get_plan(KEYS - 1)


def test_highly_compressed_large_table_is_not_broadcast(spark, settings):
    df = materialize(spark.range(500_000).selectExpr("id", "repeat('x', 100) AS text"))
    settings({sizing.BROADCAST_BYTES_SETTING: 50_000_000})
    assert sizing.estimate_bytes(df) < 5_000_000
    assert not sizing.fits_broadcast(df)
    assert sizing.fits_broadcast(df.where("id < 100000"))


def test_rows_with_repeated_keys_are_shuffled_once_for_multiple_lookups(
    spark, as_if_large
):
    key_exprs = ("id % 20 AS a", "nullif(id % 10, 3) AS b", "nullif(id % 4, 0) AS c")
    df = spark.range(2000).selectExpr("id", *key_exprs)
    lookups = [
        Lookup(
            spark.range(2, size).selectExpr(f"id AS {key}", f"-id AS of_{key}"),
            key,
            key == "a",
        )
        for key, size in {"a": 15, "b": 8, "c": 9}.items()
    ]
    expected_df = df
    for lookup in lookups:
        expected_df = expected_df.join(lookup.table, lookup.key, lookup.how)
    joined_df = attach_repeating(df, *lookups, spread_by=("id",))
    assert sorted(joined_df.columns) == sorted(expected_df.columns)
    assert collect_sorted_rows(joined_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    assert executed_plan(joined_df).count("SortMergeJoin") == 1


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = create_skewed_df(spark).withColumn("side", col("key") == 7)
    numbered_df = number_rows(df, "place", [desc("id")], within=["side"])
    group_counts, expected = Counter(), {}
    for row_id in reversed(range(ROWS)):
        group_counts[skewed_key(row_id, 7) == 7] += 1
        expected[row_id] = group_counts[skewed_key(row_id, 7) == 7]
    assert dict(collect_sorted_rows(numbered_df, "id", "place")) == expected
    assert largest_partition_share(numbered_df) < 0.3


def test_group_aggregates_are_added_to_every_row_without_skew(spark, as_if_large):
    totals_df = with_group_aggregates(
        create_skewed_df(spark), "key", "id", size=(F.sum, lit(1))
    )
    group_sizes = Counter(skewed_key(row_id, 7) for row_id in range(ROWS))
    assert collect_sorted_rows(totals_df, "id", "size") == [
        (row_id, group_sizes[skewed_key(row_id, 7)]) for row_id in range(ROWS)
    ]
    assert largest_partition_share(totals_df) < 0.2


def test_equal_counts_share_a_rank(spark):
    counts_df = create_local_df(
        spark, [("a", 5), ("b", 9), ("c", 5), ("d", 1)], "name string, n bigint"
    )
    ranked_df = with_rank_by_count(counts_df, "n", "place")
    assert collect_sorted_rows(ranked_df, "name", "place") == [
        ("a", 2),
        ("b", 1),
        ("c", 2),
        ("d", 4),
    ]


def test_duplicate_candidates_include_every_occurrence(spark):
    df = create_local_df(spark, [("a",), ("b",), ("a",), ("c",)], "name string")
    assert collect_sorted_rows(find_duplicate_candidates(df, ["name"])) == [
        ("a",),
        ("a",),
    ]


def test_cache_metadata_writes_to_disk_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_PINNED_ROWS", 10)
    assert sizing.cache_metadata(spark.range(10)).inputFiles() == []
    materialized_df = sizing.cache_metadata(spark.range(50))
    assert materialized_df.inputFiles() and materialized_df.count() == 50


def test_descending_text_key_reverses_code_point_order(spark):
    texts = ["", "\0", "E1", "E10", "E2", "e", "ñ", "\uffee", "😀"]
    keys = evaluate(spark, descending_text_key(col("text")), texts)
    assert keys == sorted(set(keys), reverse=True)


@pytest.mark.parametrize("block_edges", [20, 1_000_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, settings, block_edges
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    rng = Random(0)
    edges = [(node, node + 1) for node in range(-150, 150)]
    edges += [(2**62, node) for node in range(1000, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(140)]
    rng.shuffle(edges)
    expected_components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected_components[a] | expected_components[b]
        expected_components.update(dict.fromkeys(merged, merged))

    edges_df = create_local_df(
        spark, [*edges, *edges[:9], (5000, 5000)], "a bigint, b bigint"
    )
    actual = collect_sorted_rows(connected_components(edges_df, block_edges))
    assert [node for node, _ in actual] == sorted(expected_components)
    assert all(component in expected_components[node] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        set(expected_components.values())
    )
