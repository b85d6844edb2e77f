"""Reconciliation of slices across the ledger, staging and fact tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_format,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile,
    struct,
    trunc,
    when,
)

from duebook.functions.labels import with_labels
from duebook.functions.money import difference, zero_if_null, percent, total
from duebook.functions.ordering import nulls_last
from duebook.model import (
    COMPANY_DAY_COLUMNS,
    FACT,
    RULE_INPUT_COLUMNS,
    SLICE_COLUMNS,
    STAGING,
    Table,
)
from duebook.operators.slices import in_slices
from duebook.operators.star import Star
from duebook.sizing import cache_metadata


def compute_slice_sizes(staged: DataFrame, star: Star) -> DataFrame:
    """Return the row count and archive month of each staging and fact slice."""

    def count_slice_rows(df: DataFrame, table: Table) -> DataFrame:
        slices = df.groupBy(lit(table.name).alias("tabla"), *COMPANY_DAY_COLUMNS)
        return slices.agg(count("*").alias("filas"))

    month = trunc("fecha_carga", "month")
    slice_counts = count_slice_rows(staged, STAGING).unionByName(
        count_slice_rows(star.rows(), FACT)
    )
    return slice_counts.withColumns(
        {
            "periodo": date_format(month, "yyyyMM"),
            "desde": month,
            "hasta": add_months(month, 1),
        }
    )


def compare_class_distributions(staged: DataFrame, star: Star) -> DataFrame:
    """Compare the fact's counts and amounts with those expected from staging, per staged slice and class."""
    group_columns = [*COMPANY_DAY_COLUMNS, "clasificacion"]
    has_contract = isnotnull("numero_contrato")

    def aggregate_by_class(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*group_columns).agg(
            count_if(has_contract).alias(prefix),
            total("monto_por_cobrar", has_contract).alias(f"{prefix}_por_cobrar"),
            total("valor_en_mora", has_contract).alias(f"{prefix}_mora"),
        )

    def diff_amount(measure: str) -> Column:
        published = zero_if_null(f"publicados_{measure}")
        expected = zero_if_null(f"esperados_{measure}")
        return difference(published, expected).alias(f"dif_{measure}")

    expected = cache_metadata(aggregate_by_class(with_labels(staged), "esperados"))
    published = aggregate_by_class(
        in_slices(star.rows(), expected.select(*SLICE_COLUMNS)), "publicados"
    )
    is_match = expr("esperados = publicados AND dif_por_cobrar = 0 AND dif_mora = 0")
    return (
        expected.join(published, group_columns, "full")
        .fillna(0, ["esperados", "publicados"])
        .where("esperados + publicados > 0")
        .select(
            *group_columns,
            "esperados",
            "publicados",
            diff_amount("por_cobrar"),
            diff_amount("mora"),
        )
        .withColumn("coincide", is_match)
    )


def compare_row_counts(ledger: DataFrame, staged: DataFrame, star: Star) -> DataFrame:
    """Compare each stored slice's row counts across the ledger, staging and fact tables."""
    staging_counts = staged.groupBy(*COMPANY_DAY_COLUMNS).agg(
        count("*").alias("filas_staging"),
        count("numero_contrato").alias("con_contrato"),
    )
    fact_counts = (
        star.rows().groupBy(*COMPANY_DAY_COLUMNS).agg(count("*").alias("filas_fact"))
    )

    count_columns = ["filas_staging", "con_contrato", "filas_fact"]
    staged_rows = col("filas_staging")
    fact_rows = col("filas_fact")
    status = (
        when(staged_rows == 0, "fact_only")
        .when(fact_rows == 0, "not_loaded")
        .when(fact_rows != col("con_contrato"), "fact_differs")
        .otherwise("ok")
    )
    ledger_diff = col("filas_ledger") - when(staged_rows == 0, fact_rows).otherwise(
        staged_rows
    )
    return (
        staging_counts.join(fact_counts, COMPANY_DAY_COLUMNS, "full")
        .fillna(0, count_columns)
        .join(_get_latest_ledger_counts(ledger), COMPANY_DAY_COLUMNS, "left")
        .select(*COMPANY_DAY_COLUMNS, "filas_ledger", *count_columns)
        .withColumns({"estado": status, "dif_ledger": ledger_diff})
    )


def detect_volume_anomalies(
    ledger: DataFrame,
    staged: DataFrame,
    star: Star,
    lookback: int = 7,
    tolerance_pct: float = 20.0,
) -> DataFrame:
    """Compare each staged slice's contract count and balance with the median of the preceding slices.

    A truncated export, or one with decimal points in place of commas, passes load validation but
    is flagged here as an ``alerta``. A slice whose last file had no records counts as staged with
    a volume of 0. The ``lookback`` slices are read from staging, falling back to the fact table.
    """
    empty_slices = (
        _get_latest_ledger_counts(ledger)
        .where("filas_ledger = 0")
        .select(*COMPANY_DAY_COLUMNS)
        .dropna()
    )

    def aggregate_volumes(df: DataFrame, is_staged: bool) -> DataFrame:
        return df.groupBy(*COMPANY_DAY_COLUMNS).agg(
            struct(
                lit(is_staged).alias("is_staged"),
                count("numero_contrato").alias("contratos"),
                total("monto_por_cobrar", isnotnull("numero_contrato")).alias(
                    "total_por_cobrar"
                ),
            ).alias("volume")
        )

    def compute_deviation(column: str) -> Column:
        lookback_window = (
            Window.partitionBy("empresa")
            .orderBy("fecha_carga")
            .rowsBetween(-lookback, -1)
        )
        rolling_median = percentile(col(column).cast("double"), 0.5).over(
            lookback_window
        )
        return percent(col(column) - rolling_median, rolling_median)

    deviations = {
        "pct_contratos": compute_deviation("contratos"),
        "pct_por_cobrar": compute_deviation("total_por_cobrar"),
    }
    return (
        aggregate_volumes(
            staged.unionByName(empty_slices, allowMissingColumns=True), is_staged=True
        )
        .unionByName(aggregate_volumes(star.rows(), is_staged=False))
        .groupBy(*COMPANY_DAY_COLUMNS)
        .agg(F.max("volume").alias("volume"))
        .select(*COMPANY_DAY_COLUMNS, "volume.*")
        .withColumns(deviations)
        .withColumn(
            "alerta", greatest(lit(0.0), *map(F.abs, deviations)) > tolerance_pct
        )
        .where("is_staged")
        .drop("is_staged")
    )


def diff_resent_slices(staged: DataFrame, star: Star) -> DataFrame:
    """Return the contracts that staged slices would add to, remove from or change in stored ones."""
    join_keys = [*SLICE_COLUMNS, "numero_contrato"]
    stored = star.rows()
    staged_slices, stored_slices = (
        df.select(*SLICE_COLUMNS).distinct() for df in (staged, stored)
    )
    resent_slices = cache_metadata(
        staged_slices.join(stored_slices, list(SLICE_COLUMNS))
    )
    before = in_slices(stored, resent_slices).select(
        *join_keys, struct(*RULE_INPUT_COLUMNS).alias("antes")
    )
    after = (
        in_slices(staged, resent_slices)
        .where(isnotnull("numero_contrato"))
        .groupBy(*join_keys)
        .agg(F.min(struct(*nulls_last(RULE_INPUT_COLUMNS))).alias("row"))
        .select(
            *join_keys,
            struct(*(f"row.{name}" for name in RULE_INPUT_COLUMNS)).alias("despues"),
        )
    )
    change_type = when(isnull("antes"), "added").when(isnull("despues"), "removed")
    measures = (
        col(f"{side}.{name}").alias(f"{prefix}_{side}")
        for side in ("antes", "despues")
        for name, prefix in zip(
            RULE_INPUT_COLUMNS, ("por_cobrar", "mora", "dias"), strict=True
        )
    )
    return (
        before.join(after, join_keys, "full")
        .where(~col("antes").eqNullSafe(col("despues")))
        .select(*join_keys, change_type.otherwise("changed").alias("cambio"), *measures)
    )


def summarize_load_changes(
    before: Star, after: Star, validation_results: DataFrame
) -> DataFrame:
    """Return a load's action on each slice, with the row count and balance before and after."""

    def aggregate_by_slice(star: Star, side: str) -> DataFrame:
        return (
            star.rows()
            .groupBy(*COMPANY_DAY_COLUMNS)
            .agg(
                count("*").alias(f"filas_{side}"), total("monto_por_cobrar").alias(side)
            )
        )

    action = (
        when(isnull("registros"), "kept")
        .when(isnotnull("fallo"), "rejected")
        .when(isnull("antes"), "added")
        .otherwise("replaced")
    )
    return (
        aggregate_by_slice(before, "antes")
        .join(validation_results, COMPANY_DAY_COLUMNS, "full")
        .join(aggregate_by_slice(after, "despues"), COMPANY_DAY_COLUMNS, "left")
        .fillna(0, ["filas_antes", "filas_despues"])
        .select(
            *COMPANY_DAY_COLUMNS,
            action.alias("accion"),
            "filas_antes",
            "filas_despues",
            zero_if_null("antes").alias("por_cobrar_antes"),
            zero_if_null("despues").alias("por_cobrar_despues"),
        )
    )


def _get_latest_ledger_counts(ledger: DataFrame) -> DataFrame:
    """Return the record count (``filas_ledger``) of the latest file loaded for each slice."""
    latest_count = max_by("filas", struct("procesado_at", "id"))
    return ledger.groupBy(*COMPANY_DAY_COLUMNS).agg(latest_count.alias("filas_ledger"))
