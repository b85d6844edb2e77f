"""The calendar dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    last_day,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from duebook.model import Table, columns_of_type
from duebook.operators.star import Star

CALENDAR = Table(
    "dim_fecha",
    {
        "fecha": "date",
        **columns_of_type(
            "int", "fecha_key", "anio", "trimestre", "mes", "dia", "dia_semana"
        ),
        "fin_de_mes": "boolean",
        "empresas": "bigint",
    },
)


def calendar(star: Star) -> DataFrame:
    """Return each date from the first snapshot to the last, with a count of reporting companies."""
    day = col("fecha")
    company_counts = star.fact.groupBy(col("fecha_carga").alias("fecha")).agg(
        count_distinct("empresa_key").alias("empresas")
    )
    date_range = company_counts.agg(sequence(F.min(day), F.max(day)).alias("days"))
    return (
        date_range.select(explode("days").alias("fecha"))
        .join(company_counts, "fecha", "left")
        .select(
            day,
            (year(day) * 10_000 + month(day) * 100 + F.day(day)).alias("fecha_key"),
            year(day).alias("anio"),
            quarter(day).alias("trimestre"),
            month(day).alias("mes"),
            F.day(day).alias("dia"),
            (weekday(day) + 1).alias("dia_semana"),
            (day == last_day(day)).alias("fin_de_mes"),
            coalesce("empresas", lit(0)).alias("empresas"),
        )
    )
