"""Queries on delivered files, before anything is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.model import INBOX_FILES, FILE_ID_COLUMNS, LEDGER, INBOX_RECORDS
from duebook.operators.audit import (
    build_ledger_entries,
    with_ledger_match,
    with_outcomes,
)
from duebook.operators.numbering import get_max_key, number_rows
from duebook.reports import inbox_checks
from duebook.session import run_concurrently
from duebook.sizing import cache_metadata
from duebook.sources.deliveries import LOAD_ORDER, compute_fingerprints, filter_reports
from duebook.sources.warehouse import Warehouse, open_tables


def inbox_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List each company's report files with their load order and dates parsed from file names."""
    reports, _ = _read_reports(spark, folder)
    return number_rows(reports, "orden", LOAD_ORDER).select(
        "archivo_id",
        "empresa",
        "nombre_archivo",
        "fecha_carga",
        "fecha_en_nombre",
        "orden",
    )


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the SHA-256, size and record count of every delivered file, regardless of name."""
    files, records = _read_deliveries(spark, folder)
    return inbox_checks.with_record_counts(
        compute_fingerprints(files, records), records
    )


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find report files missing from the ledger and classify them as new, changed or renamed."""
    ledger = open_tables(spark, folder).read(LEDGER)
    return inbox_checks.find_pending_files(*_read_reports(spark, folder), ledger)


def header_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the column headers of every delivered file with their canonical names."""
    files, _ = _read_deliveries(spark, folder)
    return inbox_checks.extract_header_fields(files)


def layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect unknown and missing columns, and schema drift since the company's previous report."""
    reports, _ = _read_reports(spark, folder)
    return inbox_checks.detect_schema_drift(reports)


def unify_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize records of all layouts and delimiters to the canonical string columns."""
    return inbox_checks.unify_records(*_read_reports(spark, folder))


def parse_european_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the numeric fields of every well-formed record as exact decimals."""
    return inbox_checks.parse_record_numbers(*_read_reports(spark, folder))


def label_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Label well-formed records with their class and unpaid-days status, even in invalid files."""
    return inbox_checks.label_records_leniently(*_read_reports(spark, folder))


def file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each report in a dry run and return its first failing check, if any."""
    validated_files = inbox_checks.with_file_errors(*_read_reports(spark, folder))
    return validated_files.select(
        "archivo_id", "empresa", "nombre_archivo", "registros", "fallo"
    )


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """List every record and field that fails validation, so the sender can fix them all at once."""
    return inbox_checks.find_record_errors(*_read_reports(spark, folder))


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid reports to the ledger, skipping duplicates, and return the updated ledger."""
    reports, records = _read_reports(spark, folder)
    validated_files, fingerprints, load_order = run_concurrently(
        spark,
        lambda: cache_metadata(inbox_checks.with_file_errors(reports, records)),
        lambda: compute_fingerprints(reports, records),
        lambda: number_rows(reports, "orden", LOAD_ORDER).select("archivo_id", "orden"),
    )
    warehouse = Warehouse.trial(spark, folder)
    existing = warehouse.read(LEDGER)
    files = validated_files.join(fingerprints, "archivo_id").join(
        load_order, "archivo_id"
    )
    files = with_outcomes(with_ledger_match(files, existing, "in_ledger"))
    is_new = (col("id") > get_max_key(existing, "id")).alias("nuevo")
    ledger = warehouse.replace(
        LEDGER, existing.unionByName(build_ledger_entries(existing, files))
    )
    return ledger.select(*FILE_ID_COLUMNS, "id", "fecha_carga", "filas", is_new)


def _read_deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, folder)
    return tables.read(INBOX_FILES), tables.read(INBOX_RECORDS)


def _read_reports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files, records = _read_deliveries(spark, folder)
    return filter_reports(files), records
