"""Distributed assignment of row numbers and surrogate keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from duebook.sizing import broadcast_if_small, cache_metadata
from duebook.sources.scratch import materialize

# Keys up to this value are reserved for the source system of imported tables. Its fact table may
# contain orphaned foreign keys, which must not match a newly added dimension member.
_IMPORTED_KEY_THRESHOLD = 10**12


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from 1, restarting for each group of the ``within`` columns.

    A window would sort a whole group in one task. Instead, each task numbers one block (partition)
    of the sorted rows, offset by the sizes of the preceding blocks. Blocks are materialized first
    because range boundaries are sampled and could differ between evaluations. ``within`` columns
    must be non-null and are intended for a few large groups.
    """
    blocks_df = _materialize_blocks(df.orderBy(*within, *order_by))
    sizes_df = blocks_df.groupBy(*within, "_block").agg(
        count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*within).orderBy("_block"))
    offset = (running_count - col("_last_row")).alias("_shift")
    offsets_df = cache_metadata(sizes_df.select(*within, "_block", offset))
    joined_df = blocks_df.join(broadcast_if_small(offsets_df), [*within, "_block"])
    return joined_df.select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def get_max_key(df: DataFrame, key: str) -> Column:
    """Return the maximum key as a scalar subquery, floored at 0 so that new keys are positive."""
    return greatest(df.select(key).orderBy(desc(key)).limit(1).scalar(), lit(0))


def unkeyed_first(
    df: DataFrame, key: str, *within: str, into: str | None = None
) -> DataFrame:
    """Materialize each partition with null-``key`` rows first (step 1 of key assignment)."""
    return _materialize_blocks(df.sortWithinPartitions(*within, isnotnull(key)), into)


def collect_block_stats(
    blocks_df: DataFrame, key: str, *within: str, **extra_aggs: Column
) -> list[Row]:
    """Collect key statistics and ``extra_aggs`` per block of ``unkeyed_first`` (step 2)."""
    stats_df = blocks_df.groupBy(*within, col("_block").alias("block")).agg(
        count_if(isnull(key)).alias("unkeyed"),
        F.min("_row").alias("first_row"),
        F.max(key).alias("top"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return stats_df.collect()


def get_or_assign_key(
    key: str, block_stats: Collection[Row], max_key: int = 0
) -> Column:
    """Return a row's ``key``, or a new one above all existing keys and ``max_key`` (step 3).

    New keys are consecutive, so the maximum key grows only by the number of new members.
    """
    last_key = max(
        max_key, _IMPORTED_KEY_THRESHOLD, *(stats.top or 0 for stats in block_stats)
    )
    offsets = [0] * (max((stats.block for stats in block_stats), default=0) + 1)
    for stats in sorted(block_stats):
        offsets[stats.block] = last_key + 1 - stats.first_row
        last_key += stats.unkeyed
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return coalesce(key, expr(f"_row + array({offsets_sql})[_block]"))


def _materialize_blocks(df: DataFrame, into: str | None = None) -> DataFrame:
    position_cols = {
        "_block": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return materialize(df.withColumns(position_cols), into)
