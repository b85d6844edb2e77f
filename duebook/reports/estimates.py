"""Approximate metrics using mergeable sketches to bound memory use and shuffle size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    trunc,
    when,
)

from duebook.functions.labels import in_arrears
from duebook.model import NUMBER_TYPE
from duebook.operators.star import Star
from duebook.sizing import broadcast_if_small, cache_metadata

# 2^15 registers give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Below this limit, a scale-8 decimal has at most 15 digits and round-trips through a double.
_DOUBLE_PRECISION_LIMIT = 10**7


def estimate_monthly_distinct_counts(star: Star) -> DataFrame:
    """Estimate distinct clients, clients in arrears and devices per company and month.

    The result also includes the exact row count.
    """
    client_key = col("cliente_key")
    # The HLL sketch ignores empty strings, so add a prefix to count an empty serial number too.
    device_id = concat(lit("#"), "imei")
    return (
        star.rows()
        .groupBy("empresa", trunc("fecha_carga", "month").alias("mes"))
        .agg(
            count("*").alias("filas"),
            _estimate_distinct_count(client_key).alias("clientes"),
            _estimate_distinct_count(when(in_arrears(), client_key)).alias(
                "clientes_mora"
            ),
            _estimate_distinct_count(device_id).alias("dispositivos"),
        )
    )


def estimate_arrears_quantiles(star: Star) -> DataFrame:
    """Estimate ``QUANTILES`` of days past due and overdue amounts per company and day.

    Only contracts in arrears are included, and each quantile is an observed value. The sketch uses
    doubles, so groups that could lose precision get a second pass to recover the original decimals.
    """
    group_cols = ["empresa", "fecha_carga", "medida"]
    value = col("value")
    arrears_df = star.rows().where(in_arrears())
    unpivoted = arrears_df.unpivot(
        group_cols[:2], ["dias_impago", "valor_en_mora"], "medida", "value"
    ).dropna()
    approx_quantiles = percentile_approx(
        value.cast("double"), list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    stats = cache_metadata(
        unpivoted.groupBy(*group_cols).agg(
            count("*").alias("n"),
            F.max(value).alias("maximo"),
            approx_quantiles.alias("cuts"),
            (F.max(F.abs(value)) < _DOUBLE_PRECISION_LIMIT).alias("exact"),
        )
    )
    quantile_cols = {name: col("cuts")[index] for index, name in enumerate(QUANTILES)}
    base_cols = [*group_cols, "n", "maximo"]
    lossless_df = stats.where("exact").select(
        *base_cols,
        *(q.cast(NUMBER_TYPE).alias(name) for name, q in quantile_cols.items())
    )
    recovered_cols = (
        F.min(when(value.cast("double") == q, value)).alias(name)
        for name, q in quantile_cols.items()
    )
    lossy_df = broadcast_if_small(stats.where("NOT exact"))
    return lossless_df.unionByName(
        unpivoted.join(lossy_df, group_cols).groupBy(*base_cols).agg(*recovered_cols)
    )


def _estimate_distinct_count(column: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _HLL_LG_CONFIG_K))
