"""Client and household queries."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.star import open_star
from duebook.reports import clients, risk


def advance_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clients who have paid in advance in each company's latest snapshot."""
    return clients.find_advance_payers(open_star(spark, folder))


def client_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's current outstanding balance and worst class across all companies."""
    return clients.compute_client_exposure(open_star(spark, folder))


def linked_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients linked by shared phone numbers and total each group's overdue amount."""
    return clients.group_linked_clients(open_star(spark, folder))


def client_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a credit score for each client using a model trained on payment history."""
    return risk.score_clients(open_star(spark, folder))
