"""Filter a large table to a few of its slices."""

from pyspark.sql import DataFrame

from duebook.functions.days import date_filter
from duebook.sizing import broadcast_if_small, cache_metadata


def in_slices(df: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``slices_df``, which must include ``fecha_carga``.

    The dates are pushed down as literals, so files for other dates are pruned from the scan.
    """
    cached_df = cache_metadata(slices_df)
    days = (day for (day,) in cached_df.select("fecha_carga").collect())
    return df.where(date_filter(days)).join(
        broadcast_if_small(cached_df), cached_df.columns, "left_semi"
    )
