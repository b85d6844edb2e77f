"""Not-null, uniqueness and foreign key checks on the stored files, which enforce no constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from duebook.model import (
    DIMENSIONS,
    FACT,
    FILE_ID_COLUMNS,
    FOREIGN_KEYS,
    LABEL_COLUMNS,
    LEDGER,
    RUN_LOG,
    STAGING,
    Table,
)
from duebook.sources.warehouse import TableSource

# Expected unique key per table. Staging has no key of its own, so it is checked at the fact's grain.
TABLE_KEYS = {
    **{dimension: (dimension.natural_key,) for dimension in DIMENSIONS},
    FACT: (*FACT.slice_by, "numero_contrato"),
    STAGING: (*STAGING.slice_by, "numero_contrato"),
}
REQUIRED_COLUMNS = {
    **{dimension: (dimension.key, dimension.natural_key) for dimension in DIMENSIONS},
    FACT: (*TABLE_KEYS[FACT], "contrato_key", *LABEL_COLUMNS),
    STAGING: STAGING.slice_by,
    RUN_LOG: ("run_id", "job_name", "started_at", "status"),
    LEDGER: ("id", *FILE_ID_COLUMNS, "procesado_at"),
}


def count_required_column_nulls(tables: TableSource) -> DataFrame:
    """Count total rows and nulls for each column in ``REQUIRED_COLUMNS``."""

    def count_nulls(table: Table) -> DataFrame:
        null_counts = (
            count_if(isnull(name)).alias(name) for name in REQUIRED_COLUMNS[table]
        )
        table_stats = (lit(table.name).alias("tabla"), count("*").alias("filas"))
        counts = tables.read(table).agg(*table_stats, *null_counts)
        return counts.unpivot(["tabla", "filas"], None, "columna", "nulos")

    checks = reduce(DataFrame.unionByName, map(count_nulls, REQUIRED_COLUMNS))
    return checks.selectExpr(
        "tabla", "columna", "filas", "nulos", "nulos = 0 AS cumple"
    )


def count_key_violations(tables: TableSource) -> DataFrame:
    """Count each table's rows, rows with a null key column, distinct keys and duplicates."""

    def count_keys(table: Table) -> DataFrame:
        key_columns = TABLE_KEYS[table]
        has_null_key = reduce(Column.__or__, map(isnull, key_columns))
        return tables.read(table).agg(
            lit(table.name).alias("tabla"),
            count("*").alias("filas"),
            count_if(has_null_key).alias("sin_clave"),
            count_distinct(*key_columns).alias("claves"),
        )

    return reduce(DataFrame.unionByName, map(count_keys, TABLE_KEYS)).selectExpr(
        "*", "filas - sin_clave - claves AS repetidas", "filas = claves AS cumple"
    )


def count_foreign_key_violations(tables: TableSource) -> DataFrame:
    """Count the fact rows with a null or orphaned value in each foreign key column."""
    is_null_key = isnull("key")
    is_orphan = ~is_null_key & (col("members") == 0)

    def count_fact_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    is_nullable = _get_dimension_value(
        [not dimension.mandatory for dimension in DIMENSIONS]
    )
    checks = (
        _count_key_usage(tables)
        .groupBy("dimension")
        .agg(
            _get_dimension_value(list(FOREIGN_KEYS)).alias("columna"),
            F.sum("uses").alias("filas"),
            count_fact_rows(is_null_key).alias("nulas"),
            count_fact_rows(is_orphan).alias("huerfanas"),
            count_if(is_orphan).alias("claves_huerfanas"),
            F.min(when(is_orphan, col("first_use"))).alias("primera_fecha"),
            (
                (count_fact_rows(is_orphan) == 0)
                & (is_nullable | (count_fact_rows(is_null_key) == 0))
            ).alias("cumple"),
        )
    )
    return checks.drop("dimension")


def compute_dimension_usage(tables: TableSource) -> DataFrame:
    """Count each dimension's rows: total, referenced by the fact, and referenced on its latest date."""
    last_load_date = tables.read(FACT).agg(F.max("fecha_carga")).scalar()

    def count_dimension_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("members")).otherwise(0))

    counts = (
        _count_key_usage(tables)
        .withColumn("current", col("last_use") == last_load_date)
        .groupBy("dimension")
        .agg(
            _get_dimension_value([dimension.name for dimension in DIMENSIONS]).alias(
                "tabla"
            ),
            F.sum("members").alias("filas"),
            count_dimension_rows(col("uses") > 0).alias("usadas"),
            count_dimension_rows(col("current")).alias("usadas_ultimo_dia"),
        )
    )
    return counts.drop("dimension")


def _count_key_usage(tables: TableSource) -> DataFrame:
    """Count dimension rows and fact rows per ``dimension`` index and surrogate ``key``.

    Both sides are unioned and aggregated once instead of using six joins, so skewed keys are
    partially aggregated before the shuffle. The result has a null-key row for every dimension,
    even if all tables are empty.
    """
    fact = tables.read(FACT)
    key_dfs = [
        fact.select(
            posexplode(array(*FOREIGN_KEYS)).alias("dimension", "key"), "fecha_carga"
        ),
        fact.sparkSession.range(0, len(DIMENSIONS), 1, 1).selectExpr(
            "int(id) AS dimension"
        ),
    ]
    for index, dimension in enumerate(DIMENSIONS):
        member_exprs = (
            f"{index} AS dimension",
            f"{dimension.key} AS key",
            "true AS member",
        )
        key_dfs.append(tables.read(dimension).selectExpr(*member_exprs))
    all_keys = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), key_dfs
    )
    return all_keys.groupBy("dimension", "key").agg(
        count("member").alias("members"),
        count("fecha_carga").alias("uses"),
        F.min("fecha_carga").alias("first_use"),
        F.max("fecha_carga").alias("last_use"),
    )


def _get_dimension_value(values: list) -> Column:
    return get(lit(values), "dimension")
