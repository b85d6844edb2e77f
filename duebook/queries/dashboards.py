"""Queries for published tables and dashboard metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.model import STAGING
from duebook.operators.star import open_star
from duebook.plans.publish import publish, publish_view
from duebook.reports import detail, estimates, portfolio, rankings
from duebook.sources.warehouse import Warehouse, open_tables


def detail_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the denormalized contract detail as a view that can be filtered by date."""
    return publish_view(open_star(spark, folder), detail.DETAIL)


def masked_detail_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the contract detail with PII masked for general access."""
    return publish(Warehouse.trial(spark, folder), detail.MASKED_DETAIL)[0]


def class_summary_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the contract count, balance and overdue amount per day, company and class."""
    summary = publish(Warehouse.trial(spark, folder), portfolio.SUMMARY)[0]
    return summary.orderBy("empresa", "clasificacion", "fecha_carga")


def detail_for_day(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Return one day's contracts with their labels and distributor. Defaults to the latest day."""
    star = open_star(spark, folder)
    return detail.list_contracts_for_day(star, day or star.last_day())


def detail_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview: the first 100 contract detail rows, latest date first."""
    return detail.get_latest_detail(open_star(spark, folder))


def contract_lookup(
    spark: SparkSession,
    folder: str,
    company: str | None = None,
    number: str | None = None,
) -> DataFrame:
    """Return one contract's staged rows and labels. Defaults to the most overdue contract."""
    if (company is None) != (number is None):
        raise ValueError("a contract is named by both its company and its number")
    staged = open_tables(spark, folder).read(STAGING)
    if number is None:
        company, number = detail.find_most_overdue_contract(staged)
    return detail.get_staged_contract_rows(staged, company, number)


def day_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count snapshot rows per company and days-past-due status."""
    return portfolio.count_day_states(open_star(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per company and day, counting contracts in each class and those paid in advance."""
    return portfolio.compute_class_distribution(open_star(spark, folder))


def arrears_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of contracts in arrears and of balance overdue, per company and day."""
    return portfolio.compute_arrears_rate(open_star(spark, folder))


def arrears_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize contracts in arrears by aging bucket, per company and day."""
    return portfolio.compute_arrears_aging(open_star(spark, folder))


def arrears_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's daily arrears and the change since its previous snapshot."""
    return portfolio.compute_arrears_changes(open_star(spark, folder))


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily metrics, including distinct client counts, with subtotals by company and class."""
    return portfolio.compute_subtotals(open_star(spark, folder))


def distributor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all distributors by contract detail row count."""
    return rankings.rank_distributors_by_row_count(open_star(spark, folder))


def officer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all combinations of a seller and two officers by contract detail row count."""
    return rankings.rank_teams_by_row_count(open_star(spark, folder))


def top_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's top 10 distributors by overdue amount."""
    return rankings.get_top_overdue_distributors(open_star(spark, folder))


def top_officers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 people by overdue amount for each role, from seller to call officer."""
    return rankings.get_top_overdue_officers(open_star(spark, folder))


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of clients, clients in arrears and devices, per company and month."""
    return estimates.estimate_monthly_distinct_counts(open_star(spark, folder))


def approx_arrears_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of days past due and overdue amount for rows in arrears."""
    return estimates.estimate_arrears_quantiles(open_star(spark, folder))
