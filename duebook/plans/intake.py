"""Ingest inbox files into staging: identify the files, then parse, validate and store their records.

Records are parsed and written once, in the staging layout with one directory per file. Validation
reads only a few columns of that output. Staging a file is then just a directory move, and the
dimension and fact tables are built from the same rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from duebook.model import LEDGER, SLICE_COLUMNS, STAGING
from duebook.operators.audit import SKIPPED, with_ledger_match, with_outcomes
from duebook.operators.faults import ERROR_LOCATION_COLUMNS, with_error_locations
from duebook.operators.records import (
    split_records,
    validate_files,
    with_layout,
    parse_numeric_columns,
)
from duebook.operators.validation import RECORD_ERROR_TYPES, STAR_ERROR_TYPES
from duebook.sizing import cache_metadata
from duebook.sources.inbox import InboxFile
from duebook.sources.report_files import inspect_files, read_records
from duebook.sources.warehouse import PendingWrite, Warehouse, no_rows

log = logging.getLogger(__name__)

# Columns of the per-file load report. ``orden`` is the file's 1-based position in the load order.
FILE_REPORT_COLUMNS = (
    "orden",
    "uri",
    "empresa",
    "nombre_archivo",
    "hash_archivo",
    "bytes_file",
    "fecha_carga",
    "registros",
    "fallo",
    "resultado",
)


@dataclass(frozen=True)
class IngestionResult:
    """Validated ``files``, their valid ``rows``, and the pending staging writes keyed by ``orden``.

    The writes are in load order, so committing them leaves each partition with its last file.
    Committing moves the underlying data, so ``rows`` can only be read before the commit.
    """

    files: DataFrame
    rows: DataFrame
    drafts: dict[int, PendingWrite]


def identify_files(
    spark: SparkSession, files: Sequence[InboxFile], ledger: DataFrame
) -> DataFrame:
    """Return one row per file, with its hash, load date, layout and ``in_ledger`` flag."""
    # Both steps run Python. In a single task they would need two long-lived workers per core.
    inspected = cache_metadata(inspect_files(spark, files))
    return cache_metadata(
        with_ledger_match(with_layout(inspected), ledger, "in_ledger")
    )


def ingest_files(
    warehouse: Warehouse, file_metadata: DataFrame, skip_known: bool = True
) -> IngestionResult:
    """Parse and validate the files not yet in the ledger, and prepare their staging writes.

    A file is written if it is readable and not skipped (see ``with_outcomes``), even if the star
    schema load will reject it. Nothing is committed.
    """
    eligible_files = file_metadata.where(
        "usable AND NOT in_ledger AND fecha_carga IS NOT NULL"
    )
    fields = split_records(
        read_records(eligible_files), eligible_files, file_columns=SLICE_COLUMNS
    )
    rows = parse_numeric_columns(fields).drop("registro_id", "texto")
    temp_dir = warehouse.new_draft()
    # Partition by the non-staging columns so that the output for valid files matches the staging schema.
    rows.write.partitionBy(
        "archivo_id", "well_formed", "invalidos", *SLICE_COLUMNS
    ).parquet(temp_dir)
    rows = warehouse.spark.read.schema(rows.schema).parquet(temp_dir)
    files = cache_metadata(
        with_outcomes(validate_files(file_metadata, rows), skip_known)
    )
    pending_writes = {}
    for file in collect_in_load_order(files.select(*FILE_REPORT_COLUMNS)):
        if file.resultado != SKIPPED and file.fallo in (None, *STAR_ERROR_TYPES):
            valid_rows_path = (
                f"{temp_dir}/archivo_id={file.orden}/well_formed=true/invalidos=0"
            )
            partition_key = (file.fecha_carga, file.empresa)
            pending_writes[file.orden] = warehouse.adopt(
                STAGING, valid_rows_path, [partition_key]
            )
    return IngestionResult(files, rows, pending_writes)


def build_file_report(files: DataFrame) -> DataFrame:
    """Return ``FILE_REPORT_COLUMNS`` and ``ERROR_LOCATION_COLUMNS`` for validated files.

    Only files with record errors are re-read.
    """
    records = read_records(files.where(col("fallo").isin(*RECORD_ERROR_TYPES)))
    return cache_metadata(
        with_error_locations(files, records).select(
            *FILE_REPORT_COLUMNS, *ERROR_LOCATION_COLUMNS
        )
    )


def build_skipped_report(file_metadata: DataFrame) -> DataFrame:
    """Build the file report when every file is already in the ledger, without running a Spark job."""
    null_columns = dict.fromkeys(
        ("fallo", "columna", "valor"), lit(None).cast("string")
    )
    numeric_columns = {
        "registros": lit(0).cast("bigint"),
        "posicion": lit(None).cast("bigint"),
    }
    report = file_metadata.withColumns(
        {**null_columns, **numeric_columns, "resultado": lit(SKIPPED)}
    )
    return report.select(*FILE_REPORT_COLUMNS, *ERROR_LOCATION_COLUMNS)


def collect_in_load_order(report: DataFrame) -> list[Row]:
    """Collect the rows of a file report, sorted by load order."""
    return sorted(report.collect(), key=lambda file: file.orden)


def stage_files(warehouse: Warehouse, files: Sequence[InboxFile]) -> DataFrame:
    """Load files into staging only, ignoring the ledger, and return their ``FILE_REPORT_COLUMNS``."""
    file_metadata = identify_files(
        warehouse.spark, files, no_rows(warehouse.spark, LEDGER)
    )
    ingestion = ingest_files(warehouse, file_metadata, skip_known=False)
    warehouse.install(*ingestion.drafts.values())
    report = ingestion.files.select(*FILE_REPORT_COLUMNS)
    for file in collect_in_load_order(report):
        log.info(
            "%s %s: %d records read", file.empresa, file.nombre_archivo, file.registros
        )
    return report
