"""Client- and household-level reports on the current portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    negative,
    regexp_replace,
    when,
)

from duebook.functions.labels import (
    ARREARS,
    EXCLUDED,
    PREVENTIVE,
    in_arrears,
    is_active,
    is_not_yet_due,
)
from duebook.functions.money import zero_if_null, total
from duebook.functions.parsing import is_valid_phone_or_serial
from duebook.model import CLIENT, NAME_COLUMNS, PHONE_COLUMNS
from duebook.operators.components import connected_components
from duebook.operators.groups import with_group_aggregates
from duebook.operators.star import Star


def find_advance_payers(star: Star) -> DataFrame:
    """Return clients with a contract paid in advance in each company's latest snapshot."""
    clients = (
        star.current()
        .rows({CLIENT: ("cedula", *NAME_COLUMNS)})
        .where(isnotnull("cedula"))
        .groupBy("empresa", "cedula", *NAME_COLUMNS)
        .agg(
            count("*").alias("contratos"),
            count_if(is_not_yet_due()).alias("adelantados"),
            negative(F.min("dias_impago")).alias("dias_adelanto"),
            total("monto_por_cobrar", is_not_yet_due()).alias("total_por_cobrar"),
        )
    )
    return clients.where("adelantados > 0")


def compute_client_exposure(star: Star) -> DataFrame:
    """Compute each client's current exposure and worst class across companies and contracts."""
    worst_class = when(bool_or(in_arrears()), ARREARS).when(
        bool_or(is_active()), PREVENTIVE
    )
    return (
        star.current()
        .rows({CLIENT: ("cedula",)})
        .where(isnotnull("cedula"))
        .groupBy("cedula")
        .agg(
            count_distinct("empresa").alias("empresas"),
            count("*").alias("contratos"),
            count_if(in_arrears()).alias("en_mora"),
            total("monto_por_cobrar").alias("total_por_cobrar"),
            total("valor_en_mora").alias("total_mora"),
            F.max("dias_impago").alias("max_dias_impago"),
            worst_class.otherwise(EXCLUDED).alias("peor_clasificacion"),
        )
    )


def build_phone_edges(clients: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) connecting the keys of clients that share a phone number.

    Numbers are normalised to digits; empty and all-zero placeholders are ignored. Each client is
    linked only to the smallest client key with that number, so the edge count stays linear rather
    than quadratic for widely shared numbers.
    """
    exploded = clients.select(CLIENT.key, explode(array(*PHONE_COLUMNS)).alias("phone"))
    phones = exploded.where(is_valid_phone_or_serial(col("phone"))).select(
        col(CLIENT.key).alias("a"), regexp_replace("phone", "[^0-9]", "").alias("phone")
    )
    return with_group_aggregates(phones, "phone", spread_by="a", b=(F.min, "a")).select(
        "a", "b"
    )


def group_linked_clients(star: Star) -> DataFrame:
    """Assign clients to groups linked by shared phone numbers, with group size and arrears."""
    clients = star.tables.read(CLIENT)
    components = connected_components(build_phone_edges(clients))
    overdue = (
        star.current()
        .fact.groupBy(CLIENT.key)
        .agg(F.sum("valor_en_mora").alias("overdue"))
    )
    members = (
        clients.select(CLIENT.key, "cedula")
        .join(components.withColumnRenamed("node", CLIENT.key), CLIENT.key, "left")
        .join(overdue, CLIENT.key, "left")
        .withColumn("component", coalesce("component", CLIENT.key))
    )
    return with_group_aggregates(
        members,
        "component",
        spread_by=CLIENT.key,
        grupo_cedula=(F.min, "cedula"),
        miembros=(F.sum, lit(1)),
        mora_grupo=(F.sum, zero_if_null("overdue")),
    ).select("cedula", "grupo_cedula", "miembros", "mora_grupo")
