"""Data quality and reconciliation queries for staging and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.labels import with_labels
from duebook.model import CLIENT, LEDGER, RULE_INPUT_COLUMNS, SLICE_COLUMNS, STAGING
from duebook.operators.star import Star
from duebook.reports import integrity, reconciliation, staging_checks
from duebook.sources.warehouse import open_tables


def label_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Label every staged row with its collection class and unpaid-days status."""
    return with_labels(
        _read_staging(spark, folder).select(
            *SLICE_COLUMNS, "numero_contrato", *RULE_INPUT_COLUMNS
        )
    )


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each staged slice's rows by class, and the rows classified from suspect amounts."""
    return staging_checks.compute_class_coverage(_read_staging(spark, folder))


def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse staged sale dates and flag those that are blank or would fail a load."""
    return staging_checks.check_sale_dates(_read_staging(spark, folder))


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every staged column per slice: nulls, blanks, negatives, zeros and min/max."""
    return staging_checks.profile_columns(_read_staging(spark, folder))


def duplicate_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate contracts within each staged slice."""
    return staging_checks.find_duplicate_contracts(_read_staging(spark, folder))


def natural_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients, devices and contracts reported with conflicting attributes on the same day."""
    return staging_checks.find_attribute_conflicts(_read_staging(spark, folder))


def client_contact_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored phone numbers, addresses and emails that the next client merge would erase."""
    tables = open_tables(spark, folder)
    return staging_checks.find_contacts_at_risk(
        tables.read(STAGING), tables.read(CLIENT)
    )


def check_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate keys in the dimension, fact and staging tables."""
    return integrity.count_key_violations(open_tables(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the required columns of every table."""
    return integrity.count_required_column_nulls(open_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count foreign keys in the fact table with no matching dimension row."""
    return integrity.count_foreign_key_violations(open_tables(spark, folder))


def dimension_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each dimension's rows and how many of them the fact table references."""
    return integrity.compute_dimension_usage(open_tables(spark, folder))


def slice_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the slices in the staging and fact tables with their sizes and months."""
    return reconciliation.compute_slice_sizes(*_read_staging_and_star(spark, folder))


def reconcile_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the published class distribution with the one derived from staging."""
    return reconciliation.compare_class_distributions(
        *_read_staging_and_star(spark, folder)
    )


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each slice's row count across the ledger, staging and fact tables."""
    ledger = open_tables(spark, folder).read(LEDGER)
    return reconciliation.compare_row_counts(
        ledger, *_read_staging_and_star(spark, folder)
    )


def slice_volume_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Check each staged slice for an anomalous contract count or total balance."""
    ledger = open_tables(spark, folder).read(LEDGER)
    return reconciliation.detect_volume_anomalies(
        ledger, *_read_staging_and_star(spark, folder)
    )


def resent_slice_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the contracts that each re-sent slice would add, remove or change."""
    return reconciliation.diff_resent_slices(*_read_staging_and_star(spark, folder))


def _read_staging(spark: SparkSession, folder: str) -> DataFrame:
    return open_tables(spark, folder).read(STAGING)


def _read_staging_and_star(spark: SparkSession, folder: str) -> tuple[DataFrame, Star]:
    tables = open_tables(spark, folder)
    return tables.read(STAGING), Star.of(tables)
