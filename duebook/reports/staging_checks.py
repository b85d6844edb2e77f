"""Data quality checks and profiling for staged data, including the impact of loading it."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from duebook.functions.labels import (
    CLASSES,
    in_collection_class,
    is_active,
    with_labels,
)
from duebook.functions.ordering import LoadOrder
from duebook.functions.parsing import is_invalid_sale_date, is_blank_text, sale_date
from duebook.model import (
    CLIENT,
    CONTACT_COLUMNS,
    CONTRACT,
    DEVICE,
    NUMBER_TYPE,
    NUMBER_COLUMNS,
    REPORT_COLUMNS,
    SLICE_COLUMNS,
    STAGING,
    Dimension,
)
from duebook.operators.dimensions import select_dimension_rows, build_ranking_struct
from duebook.operators.groups import find_duplicate_candidates
from duebook.operators.numbering import get_max_key, number_rows
from duebook.session import run_concurrently
from duebook.sources.warehouse import TableSource

_INCREMENTAL_DIMENSIONS = (CLIENT, DEVICE, CONTRACT)


def check_sale_dates(staging_df: DataFrame) -> DataFrame:
    """Return the parsed date, status (ok, blank or invalid) and row count per raw sale date."""
    raw_date = col("fecha_venta")
    parsed_date = sale_date(raw_date)
    status = (
        when(is_invalid_sale_date(raw_date), "invalid")
        .when(parsed_date.isNull(), "blank")
        .otherwise("ok")
    )
    return (
        staging_df.groupBy(raw_date)
        .agg(count("*").alias("filas"))
        .select(raw_date, parsed_date.alias("fecha"), status.alias("estado"), "filas")
    )


def find_duplicate_contracts(staging_df: DataFrame) -> DataFrame:
    """Return contracts duplicated within a slice, with their row and distinct version counts."""
    key_columns = [*SLICE_COLUMNS, "numero_contrato"]
    candidates = find_duplicate_candidates(
        staging_df.where(isnotnull("numero_contrato")), key_columns
    )
    versions = candidates.groupBy(*STAGING.columns).count()
    return (
        versions.groupBy(*key_columns)
        .agg(F.sum("count").alias("filas"), count("*").alias("versiones"))
        .where("filas > 1")
    )


def find_attribute_conflicts(staging_df: DataFrame) -> DataFrame:
    """Return clients, devices and contracts with conflicting attributes on the same load date.

    There are few companies, so they are counted with ``collect_set``. A second distinct count
    would make Spark shuffle every row three times.
    """

    def find_conflicts(dimension: Dimension) -> DataFrame:
        key = dimension.natural_key
        candidates = find_duplicate_candidates(
            staging_df.where(isnotnull(key)), ["fecha_carga", key]
        )
        grouped = candidates.groupBy(
            "fecha_carga", lit(key).alias("columna"), col(key).alias("valor")
        )
        return grouped.agg(
            count_distinct(struct(*dimension.attributes)).alias("versiones"),
            count("*").alias("filas"),
            array_size(collect_set("empresa")).cast("bigint").alias("empresas"),
        ).where("versiones > 1")

    jobs = (partial(find_conflicts, dimension) for dimension in _INCREMENTAL_DIMENSIONS)
    return reduce(
        DataFrame.unionByName, run_concurrently(staging_df.sparkSession, *jobs)
    )


def find_contacts_at_risk(staging_df: DataFrame, clients_df: DataFrame) -> DataFrame:
    """Return stored contact values that a merge would set to null, with the responsible slice."""
    latest = F.min(
        build_ranking_struct(CLIENT, LoadOrder.by_slice().newest_first, *SLICE_COLUMNS)
    )
    incoming = (
        select_dimension_rows(staging_df, CLIENT)
        .groupBy("cedula")
        .agg(latest.alias("row"))
    )
    lost_values = (
        when(isnull(f"row.{name}"), col(name)).alias(name) for name in CONTACT_COLUMNS
    )
    return (
        clients_df.join(incoming, "cedula")
        .select("cedula", "row.empresa", "row.fecha_carga", *lost_values)
        .unpivot(
            ["cedula", *SLICE_COLUMNS],
            list(CONTACT_COLUMNS),
            "columna",
            "valor_perdido",
        )
        .where(isnotnull("valor_perdido"))
        .select("cedula", "columna", "valor_perdido", "empresa", "fecha_carga")
    )


def find_new_members(staging_df: DataFrame, tables: TableSource) -> DataFrame:
    """Return new clients, devices and contracts, numbered and keyed in order of first load."""

    def find_unmatched(dimension: Dimension) -> DataFrame:
        natural_key = dimension.natural_key
        existing = tables.read(dimension)
        first_seen = F.min(LoadOrder.by_slice().oldest_first).alias("first")
        members = (
            select_dimension_rows(staging_df, dimension)
            .groupBy(natural_key)
            .agg(first_seen)
        )
        return members.join(existing, natural_key, "left_anti").select(
            lit(dimension.name).alias("tabla"),
            col(natural_key).alias("clave_natural"),
            "first.*",
            get_max_key(existing, dimension.key).alias("highest"),
        )

    new_members = reduce(
        DataFrame.unionByName, map(find_unmatched, _INCREMENTAL_DIMENSIONS)
    )
    numbered = number_rows(
        new_members, "orden", [*SLICE_COLUMNS, "clave_natural"], within=["tabla"]
    )
    return numbered.withColumn("clave", col("highest") + col("orden")).drop("highest")


def compute_class_coverage(staging_df: DataFrame) -> DataFrame:
    """Count each slice's rows by collection class, and those with null or negative amounts."""
    balance = col("monto_por_cobrar")
    overdue = col("valor_en_mora")
    conditions = {
        **{name.lower(): in_collection_class(name) for name in CLASSES},
        "con_nulo": balance.isNull() | overdue.isNull(),
        "con_negativo": (balance < 0) | (overdue < 0),
        "mora_sin_saldo": ~is_active() & (overdue > 0),
    }
    has_contract = isnotnull("numero_contrato")
    return (
        with_labels(staging_df)
        .groupBy("empresa", "fecha_carga")
        .agg(
            count("*").alias("filas"),
            count_if(~has_contract).alias("sin_contrato"),
            *(
                count_if(has_contract & cond).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )


def profile_columns(staging_df: DataFrame) -> DataFrame:
    """Return null, blank, negative and zero counts, plus min and max, per column and slice.

    All columns are profiled in one aggregation; only the result is unpivoted to a row per column.
    """
    null_count = lit(None).cast("bigint")
    null_number = lit(None).cast(NUMBER_TYPE)

    def profile_column(name: str) -> Column:
        value = col(name)
        if name in NUMBER_COLUMNS:
            sign_counts = [count_if(value < 0), count_if(value == 0)]
            metrics = [null_count, *sign_counts, F.min(value), F.max(value)]
        else:
            metrics = [
                count_if(is_blank_text(value)),
                null_count,
                null_count,
                null_number,
                null_number,
            ]
        return struct(lit(name), count("*"), count("*") - count(value), *metrics)

    columns = (
        "columna",
        "filas",
        "nulos",
        "vacios",
        "negativos",
        "ceros",
        "minimo",
        "maximo",
    )
    slice_profiles = staging_df.groupBy("empresa", "fecha_carga").agg(
        array(*map(profile_column, REPORT_COLUMNS)).alias("profiles")
    )
    return slice_profiles.select(
        "empresa", "fecha_carga", inline("profiles").alias(*columns)
    )
