"""Deterministic, bounded-size sampling that is independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod


def hashed_sample(
    df: DataFrame, size: int, hash_col: Column, row_count: int | None = None
) -> DataFrame:
    """Sample up to ``size`` rows by the 64-bit ``hash_col``; keep all if ``row_count <= size``.

    Pre-filters to about ``2 * size`` rows so that no task has to collect more than that.
    """
    row_count = df.count() if row_count is None else row_count
    return (
        df.where(pmod(hash_col, lit(max(row_count, 1))) < 2 * size)
        .orderBy(hash_col)
        .limit(size)
    )
