"""Streaming upserts into the client dimension from staged rows that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.ordering import LoadOrder
from duebook.model import CLIENT, SLICE_COLUMNS, Table
from duebook.operators.dimensions import select_dimension_rows, build_ranking_struct
from duebook.operators.numbering import (
    get_or_assign_key,
    collect_block_stats,
    unkeyed_first,
)
from duebook.sources.warehouse import Warehouse
from duebook.streaming.sinks import BUCKETS, upsert_each_batch

_LINEAGE_COLUMNS = (*SLICE_COLUMNS, *CLIENT.tie_break)
INPUT_COLUMNS = (CLIENT.natural_key, *CLIENT.attributes, *_LINEAGE_COLUMNS)

# The stream stores the dimension with lineage columns: the source partition and contract of each
# client's attributes. Other readers ignore them, and they are null in rows written by a batch load.
CLIENTS_WITH_LINEAGE = Table(
    CLIENT.name,
    {
        **CLIENT.types,
        "fecha_carga": "date",
        "empresa": "string",
        "numero_contrato": "string",
    },
)


def upsert_clients(
    staged: DataFrame, warehouse: Warehouse, buckets: int = BUCKETS
) -> DataStreamWriter:
    """Build a writer that upserts a stream of staged rows into the client dimension.

    Stored and incoming rows are ranked in the same order as in a batch load, so late-arriving rows
    do not overwrite newer ones, and replaying a row or micro-batch has no effect.
    """
    updates_df = select_dimension_rows(staged, CLIENT).select(*INPUT_COLUMNS)
    merge_key = [CLIENT.natural_key]
    return upsert_each_batch(
        updates_df, warehouse, CLIENTS_WITH_LINEAGE, merge_key, _merge_clients, buckets
    )


def _merge_clients(
    warehouse: Warehouse, stored: DataFrame, batch: DataFrame
) -> DataFrame:
    sort_key = struct(isnull("fecha_carga"), LoadOrder.by_slice().newest_first)
    clients_df = unkeyed_first(
        stored.unionByName(batch, allowMissingColumns=True)
        .groupBy(CLIENT.natural_key)
        .agg(
            F.min(CLIENT.key).alias(CLIENT.key),
            F.min(build_ranking_struct(CLIENT, sort_key, *SLICE_COLUMNS)).alias("row"),
        )
        .select(
            *CLIENT.columns[:2],
            *(f"row.{name}" for name in (*CLIENT.attributes, *_LINEAGE_COLUMNS)),
        ),
        CLIENT.key,
        into=warehouse.new_draft(),
    )
    (max_key,) = warehouse.read(CLIENT).agg(F.max(CLIENT.key)).first()
    surrogate_key = get_or_assign_key(
        CLIENT.key, collect_block_stats(clients_df, CLIENT.key), max_key or 0
    )
    return clients_df.withColumn(CLIENT.key, surrogate_key)
