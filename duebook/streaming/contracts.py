"""Streaming aggregation of snapshots into each contract's current state and arrears history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.labels import in_arrears, with_labels
from duebook.model import (
    COMPANY,
    CONTRACT_ID_COLUMNS,
    FACT,
    LABEL_COLUMNS,
    NUMBER_TYPE,
    RULE_INPUT_COLUMNS,
    Table,
    columns_of_type,
)
from duebook.sizing import broadcast_if_small
from duebook.sources.warehouse import Warehouse
from duebook.streaming.sinks import BUCKETS, upsert_each_batch

INPUT_COLUMNS = (*FACT.slice_by, "numero_contrato", *RULE_INPUT_COLUMNS)
CONTRACT_STATE = Table(
    "estado_contrato",
    {
        **columns_of_type("string", *CONTRACT_ID_COLUMNS),
        "ultima_fecha": "date",
        **columns_of_type(NUMBER_TYPE, "monto_por_cobrar", "valor_en_mora"),
        **columns_of_type("string", *LABEL_COLUMNS),
        **columns_of_type("bigint", "snapshots", "snapshots_mora"),
        **columns_of_type("date", "primera_mora", "ultima_mora"),
    },
)


def track_contracts(
    snapshots: DataFrame, warehouse: Warehouse, buckets: int = BUCKETS
) -> DataStreamWriter:
    """Maintain ``CONTRACT_STATE`` from a stream of fact rows, one per contract and day.

    Spark's state store holds a fixed-size aggregate per contract. All aggregations are
    order-independent, so late data needs no special handling. Company names come from the company
    dimension as of stream start; rows with no matching company are dropped.
    """
    load_date = col("fecha_carga")
    arrears_date = when(in_arrears(), load_date)
    state_df = (
        with_labels(snapshots)
        .join(broadcast_if_small(warehouse.read(COMPANY)), COMPANY.key)
        .groupBy(*CONTRACT_ID_COLUMNS)
        .agg(
            F.max(load_date).alias("ultima_fecha"),
            *(max_by(name, load_date).alias(name) for name in RULE_INPUT_COLUMNS),
            count("*").alias("snapshots"),
            count(arrears_date).alias("snapshots_mora"),
            F.min(arrears_date).alias("primera_mora"),
            F.max(arrears_date).alias("ultima_mora"),
        )
    )
    updates_df = with_labels(state_df)
    writer = upsert_each_batch(
        updates_df, warehouse, CONTRACT_STATE, CONTRACT_ID_COLUMNS, buckets=buckets
    )
    return writer.outputMode("update")
