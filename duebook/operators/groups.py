"""Group aggregates and rankings that avoid shuffling a whole group into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)

from duebook.sizing import fits_broadcast
from duebook.sources.scratch import materialize

_NUM_SALT_BUCKETS = 512


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, equivalent to a window over the non-null ``key``.

    Each aggregation is ``(function, value)``, where the function can merge its own partial results:
    ``sum``, ``min`` or ``max``. Groups are salted by ``spread_by`` and aggregated per bucket. Only
    the partial aggregates are merged, and the results are joined back on the key and salt.
    """
    salted_df = df.withColumn(
        "_part", pmod(xxhash64(spread_by), lit(_NUM_SALT_BUCKETS))
    )
    partial_aggs_df = salted_df.groupBy(key, "_part").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    window = Window.partitionBy(key)
    group_aggs_df = partial_aggs_df.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(group_aggs_df, [key, "_part"]).drop("_part")


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate ``key``, possibly including false positives.

    Duplicates are normally rare, so detecting them by key hash avoids shuffling full rows. If there
    are too many duplicate hashes to broadcast, all rows are returned.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*key))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    if not fits_broadcast(duplicate_hashes_df):
        return df
    return hashed_df.join(broadcast(duplicate_hashes_df), "_hash", "left_semi").drop(
        "_hash"
    )


def with_rank_by_count(
    groups_df: DataFrame, count_col: str, rank_col: str
) -> DataFrame:
    """Rank groups by descending row count; ties share a rank.

    Only the distinct counts are ranked and broadcast. Counts that sum to N have fewer than sqrt(2N)
    distinct values, about a million for a trillion rows, regardless of the number of groups.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram_df = groups_df.groupBy(count_col).agg(count("*").alias("_groups"))
    rank = coalesce(F.sum("_groups").over(preceding_window), lit(0)) + 1
    ranks_df = histogram_df.select(count_col, rank.alias(rank_col))
    return groups_df.join(broadcast(ranks_df), count_col).select(
        *groups_df.columns, rank_col
    )


def top_per_group(
    df: DataFrame, key: str, order_by: list[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with the row number in ``puesto``.

    Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("puesto", row_number).where(col("puesto") <= limit)
