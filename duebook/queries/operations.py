"""Queries on the run log and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from duebook.model import LEDGER, RUN_LOG
from duebook.reports import operations
from duebook.sources.warehouse import open_tables


def run_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """List every load attempt with its status, row count, duration and error message."""
    return operations.list_runs(open_tables(spark, folder).read(RUN_LOG))


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent load attempts."""
    return operations.get_latest_runs(open_tables(spark, folder).read(RUN_LOG))


def processed_file_log(spark: SparkSession, folder: str) -> DataFrame:
    """List loaded files in processing order, flagging the current source file of each slice."""
    return operations.list_loaded_files(open_tables(spark, folder).read(LEDGER))


def missing_load_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Find every company and day without a successful load."""
    return operations.find_missing_loads(open_tables(spark, folder).read(RUN_LOG))
