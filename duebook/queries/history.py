"""Queries on contract history across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from duebook.model import STAGING
from duebook.operators.star import open_star
from duebook.reports import history, risk
from duebook.sources.warehouse import open_tables


def contract_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each contract's daily class and amounts with its previous snapshot."""
    return history.build_daily_history(open_star(spark, folder))


def class_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count contract class transitions per company and day."""
    return history.compute_class_transitions(open_star(spark, folder))


def arrears_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's continuous arrears spells with duration, peak and exit class."""
    return history.spells(open_star(spark, folder))


def cure_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival curve of arrears spells for each company."""
    return history.compute_cure_curve(open_star(spark, folder))


def contract_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change history of each staged contract's collection group and device lock state."""
    return history.build_state_history(open_tables(spark, folder).read(STAGING))


def portfolio_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down daily balance changes by added, removed, paid-down and increased contracts."""
    return history.compute_portfolio_movement(open_star(spark, folder))


def monthly_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute roll rates between aging bands across consecutive month-end snapshots."""
    return history.compute_roll_rates(open_star(spark, folder))


def sale_cohort_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Compute arrears by sale-month cohort at each month end."""
    return history.compute_cohort_arrears(open_star(spark, folder))


def class_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each company's class distribution over the next 30 snapshots."""
    return history.forecast_class_distribution(open_star(spark, folder))


def arrears_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted arrears risk and actual outcomes for last week's preventive contracts."""
    return risk.predict_arrears_risk(open_star(spark, folder))
