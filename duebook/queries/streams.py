"""Queries that replay stored rows through the streaming jobs, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from duebook.model import CLIENT, FACT, SLICE_COLUMNS, STAGING
from duebook.operators.audit import SUCCESS, has_outcome
from duebook.operators.star import Star
from duebook.plans.replay import delivered
from duebook.reports.portfolio import class_summary
from duebook.sources.warehouse import Warehouse
from duebook.streaming import clients, contracts, summary
from duebook.streaming.backfill import backfill, backfill_files


def stream_inbox_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest files as they arrive and summarise each loaded slice with its latest file ID."""
    warehouse = Warehouse.trial(spark, folder)
    with delivered(spark, folder) as deliveries:
        load_report = backfill_files(deliveries, warehouse)
    latest_files = (
        load_report.where(has_outcome(SUCCESS))
        .groupBy(*SLICE_COLUMNS)
        .agg(max_by("archivo_id", "run_id").alias("archivo_id"))
    )
    loaded_star = Star.of(Warehouse(spark, warehouse.root)).in_named_slices(
        latest_files
    )
    summary_df = class_summary(loaded_star).join(latest_files, list(SLICE_COLUMNS))
    measure_cols = ("contratos", "total_por_cobrar", "total_mora")
    return summary_df.select(
        *SLICE_COLUMNS, "clasificacion", "archivo_id", *measure_cols
    )


def stream_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all staged rows, including late-arriving ones, and return the class summary."""
    warehouse = Warehouse.trial(spark, folder)
    staging_df = warehouse.read(STAGING).select(*summary.INPUT_COLUMNS)
    return backfill(staging_df, summary.summarise, warehouse).read(
        summary.RUNNING_SUMMARY
    )


def stream_client_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all staged rows and return the client dimension with each client's source slice."""
    warehouse = Warehouse.trial(spark, folder)
    staging_df = warehouse.read(STAGING).select(*clients.INPUT_COLUMNS)
    df = backfill(staging_df, clients.upsert_clients, warehouse).read(
        clients.CLIENTS_WITH_LINEAGE
    )
    return df.select(CLIENT.natural_key, CLIENT.key, *CLIENT.attributes, *SLICE_COLUMNS)


def stream_contract_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all snapshots and return each contract's current state and arrears history."""
    warehouse = Warehouse.trial(spark, folder)
    snapshots = warehouse.read(FACT).select(*contracts.INPUT_COLUMNS)
    return backfill(snapshots, contracts.track_contracts, warehouse).read(
        contracts.CONTRACT_STATE
    )
