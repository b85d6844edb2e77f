"""Debt collection queries."""

from pyspark.sql import DataFrame, SparkSession

from duebook.model import STAGING
from duebook.operators.star import open_star
from duebook.reports import collecting
from duebook.sources.warehouse import open_tables


def collection_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Build today's call list for each company: contracts in arrears first, then those due soon."""
    return collecting.build_worklist(open_star(spark, folder))


def device_lock_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices to lock, unlock, release or review based on their contracts' payment status."""
    return collecting.find_lock_mismatches(open_tables(spark, folder).read(STAGING))


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices used as collateral for multiple open contracts, with the balance each secures."""
    return collecting.find_shared_devices(open_star(spark, folder))
