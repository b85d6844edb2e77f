"""Dashboard metrics per company and day. Each uses one scan, partially aggregated before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lag, when

from duebook.functions.labels import (
    CLASSES,
    aging_band,
    in_arrears,
    in_collection_class,
    is_active,
    is_not_yet_due,
)
from duebook.functions.money import difference, percent, total
from duebook.model import (
    COMPANY_DAY_COLUMNS,
    SLICE_COLUMNS,
    TOTAL_TYPE,
    Table,
    columns_of_type,
)
from duebook.operators.star import Star

SUMMARY = Table(
    "resumen_clasificacion",
    {
        "fecha_carga": "date",
        **columns_of_type("string", "empresa", "clasificacion"),
        "contratos": "bigint",
        **columns_of_type(TOTAL_TYPE, "total_por_cobrar", "total_mora"),
    },
)


def summary_measures() -> list[Column]:
    """Return the class summary aggregates. A total is null if all of its inputs are null."""
    return [
        count("*").alias("contratos"),
        F.sum("monto_por_cobrar").alias("total_por_cobrar"),
        F.sum("valor_en_mora").alias("total_mora"),
    ]


def class_count_measures() -> list[Column]:
    """Return one row count aggregate per class, aliased to the lowercase class name."""
    return [count_if(in_collection_class(name)).alias(name.lower()) for name in CLASSES]


def arrears_measures() -> list[Column]:
    """Return aggregates for the number of rows in arrears and their overdue amount."""
    return [
        count_if(in_arrears()).alias("en_mora"),
        total("valor_en_mora", in_arrears()).alias("total_mora"),
    ]


def class_summary(star: Star) -> DataFrame:
    """Aggregate contract count, balance and overdue amount per day, company and class."""
    return star.rows().groupBy(*SLICE_COLUMNS, "clasificacion").agg(*summary_measures())


def count_day_states(star: Star) -> DataFrame:
    """Count snapshot rows per company and days-past-due status, across all dates."""
    return (
        star.rows().groupBy("empresa", "estado_dias").agg(count("*").alias("contratos"))
    )


def compute_class_distribution(star: Star) -> DataFrame:
    """Count contracts per company and day: in total, by class and paid in advance."""
    return (
        star.rows()
        .groupBy(*COMPANY_DAY_COLUMNS)
        .agg(
            count("*").alias("contratos"),
            *class_count_measures(),
            count_if(is_not_yet_due()).alias("adelantados"),
        )
    )


def compute_arrears_rate(star: Star) -> DataFrame:
    """Compute the percentage of active contracts in arrears, and of the balance that is overdue."""
    totals = (
        star.rows()
        .groupBy(*COMPANY_DAY_COLUMNS)
        .agg(
            count_if(is_active()).alias("activos"),
            count_if(in_arrears()).alias("en_mora"),
            total("monto_por_cobrar").alias("total_por_cobrar"),
            total("monto_por_cobrar", in_arrears()).alias("saldo_en_mora"),
            total("valor_en_mora", in_arrears()).alias("total_mora"),
        )
    )
    return totals.withColumns(
        {
            "pct_mora": percent(col("en_mora"), col("activos")),
            "pct_vencido": percent(col("total_mora"), col("total_por_cobrar")),
        }
    )


def compute_arrears_aging(star: Star) -> DataFrame:
    """Aggregate contracts in arrears by aging band, with each band's share within its slice."""
    bands = (
        star.rows()
        .where(in_arrears())
        .groupBy(*COMPANY_DAY_COLUMNS, aging_band(col("dias_impago")).alias("tramo"))
        .agg(*summary_measures())
    )
    slice_total = F.sum("contratos").over(Window.partitionBy(*COMPANY_DAY_COLUMNS))
    return bands.withColumn("pct_contratos", percent(col("contratos"), slice_total))


def compute_arrears_changes(star: Star) -> DataFrame:
    """Compute each company's daily arrears and the change since its previous snapshot."""
    company_window = Window.partitionBy("empresa").orderBy("fecha_carga")
    daily_arrears = star.rows().groupBy(*COMPANY_DAY_COLUMNS).agg(*arrears_measures())
    return daily_arrears.withColumns(
        {
            "fecha_anterior": lag("fecha_carga").over(company_window),
            "dif_contratos": col("en_mora") - lag("en_mora").over(company_window),
            "dif_mora": difference(
                col("total_mora"), lag("total_mora").over(company_window)
            ),
        }
    )


def compute_subtotals(star: Star) -> DataFrame:
    """Compute daily metrics and distinct clients by company and class, by each alone, and overall.

    Counts and amounts are rolled up from the class summary. Only the distinct client count needs a
    large shuffle, which excludes the amount columns.
    """
    group_columns = (*SLICE_COLUMNS, "clasificacion")
    grouping_sets = [
        group_columns,
        SLICE_COLUMNS,
        ("fecha_carga", "clasificacion"),
        ("fecha_carga",),
    ]
    subtotals = (
        class_summary(star)
        .groupingSets(grouping_sets, *group_columns)
        .agg(
            F.sum("contratos").alias("contratos"),
            total("total_por_cobrar").alias("total_por_cobrar"),
            total("total_mora").alias("total_mora"),
        )
    )
    by_company = isnotnull("empresa")
    by_class = isnotnull("clasificacion")
    level = (
        when(by_company & by_class, "empresa_clase")
        .when(by_company, "empresa")
        .when(by_class, "clase")
        .otherwise("total")
    )
    measures = ("contratos", "clientes", "total_por_cobrar", "total_mora")
    return (
        subtotals.unionByName(_count_distinct_clients(star), allowMissingColumns=True)
        .groupBy("fecha_carga", level.alias("nivel"), "empresa", "clasificacion")
        .agg(*(F.max(name).alias(name) for name in measures))
        .fillna(0, ["clientes"])
    )


def _count_distinct_clients(star: Star) -> DataFrame:
    """Count distinct clients per day, company and class; a null company or class marks a subtotal."""
    client_day_columns = ("fecha_carga", "cliente_key")
    clients = (
        star.rows()
        .where(isnotnull("cliente_key"))
        .groupingSets(
            [(*client_day_columns, "empresa"), client_day_columns],
            *client_day_columns,
            "empresa",
        )
        .agg(*(bool_or(in_collection_class(name)).alias(name) for name in CLASSES))
    )
    counts = clients.groupBy(*SLICE_COLUMNS).agg(
        count("*").alias("any"), *(count_if(name).alias(name) for name in CLASSES)
    )
    return (
        counts.unpivot(list(SLICE_COLUMNS), None, "clasificacion", "clientes")
        .replace("any", None, "clasificacion")
        .where("clientes > 0")
    )
