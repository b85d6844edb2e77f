"""Build audit records for the processed-file ledger and the run log.

Throughout this module, ``files`` has the file id columns, ``fecha_carga``, ``orden`` (1-based load
order), ``registros`` (record count) and ``fallo`` (error code).
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lit,
    substring,
    when,
)

from duebook.model import FILE_ID_COLUMNS, RUN_LOG
from duebook.operators.numbering import get_max_key
from duebook.operators.validation import ERROR_MESSAGES
from duebook.sizing import broadcast_if_small

# File outcomes and run statuses, as written to the logs.
SKIPPED = "omitido"
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
JOB_NAME = "etl"
MAX_ERROR_LENGTH = 2000


def utc_now() -> Column:
    """Return the current UTC time as a timestamp literal, regardless of the session time zone."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def with_ledger_match(
    files: DataFrame,
    ledger: DataFrame,
    flag_col: str,
    join_keys: tuple[str, ...] = FILE_ID_COLUMNS,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if the file matches a ledger row on ``join_keys``."""
    entries = ledger.select(*join_keys).distinct().withColumn(flag_col, lit(True))
    joined_df = files.join(broadcast_if_small(entries), list(join_keys), "left")
    return joined_df.withColumn(flag_col, isnotnull(flag_col))


def with_outcomes(files: DataFrame, skip_processed: bool = True) -> DataFrame:
    """Add each file's outcome (``resultado``) as if the files were loaded sequentially.

    A file counts as processed if it is ``in_ledger`` or an identical file succeeds earlier in the
    load order. Failed files do not count as processed.
    """
    is_valid = isnull("fallo")
    outcome = when(is_valid, SUCCESS).otherwise(FAILED)
    if skip_processed:
        first_valid = F.min(when(is_valid, col("orden"))).over(
            Window.partitionBy(*FILE_ID_COLUMNS)
        )
        is_processed = col("in_ledger") | (col("orden") > first_valid)
        outcome = when(is_processed, SKIPPED).otherwise(outcome)
    return files.withColumn("resultado", outcome)


def has_outcome(outcome: str) -> Column:
    """Return a predicate matching files whose ``resultado`` equals ``outcome``."""
    return col("resultado") == outcome


def build_ledger_entries(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Build one new ledger row for each successfully loaded file."""
    return files.where(has_outcome(SUCCESS)).select(
        (get_max_key(ledger, "id") + col("orden")).alias("id"),
        *FILE_ID_COLUMNS,
        "fecha_carga",
        col("registros").alias("filas"),
        utc_now().alias("procesado_at"),
    )


def failure_reason() -> Column:
    """Return the error code in ``fallo`` with its description, or null if there is no error."""
    error = col("fallo")
    return coalesce(
        *(
            when(error == code, f"{code}: {text}")
            for code, text in ERROR_MESSAGES.items()
        )
    )


def error_message() -> Column:
    """Append the error location to ``failure_reason``. The value is last as it may be truncated."""
    fields = {"; record ": "posicion", "; column ": "columna", "; value: ": "valor"}
    details = (
        concat(lit(label), col(name).cast("string")) for label, name in fields.items()
    )
    return substring(
        concat(failure_reason(), concat_ws("", *details)), 1, MAX_ERROR_LENGTH
    )


@dataclass(frozen=True)
class Attempts:
    """Builder for one load's run log entries in each status."""

    last_run_id: int
    started_at: Column

    @classmethod
    def after(cls, run_log: DataFrame) -> "Attempts":
        """Create attempts that start now and continue from the highest id in ``run_log``."""
        (max_run_id,) = run_log.select("run_id").orderBy(desc("run_id")).first() or [0]
        return cls(max(max_run_id, 0), utc_now())

    def with_run_ids(self, files: DataFrame) -> DataFrame:
        """Assign each file a ``run_id`` above all existing ids, increasing in load order."""
        return files.withColumn("run_id", col("orden") + self.last_run_id)

    def running(self, files: DataFrame) -> DataFrame:
        """Build log entries marking ``files`` as running."""
        return self._log(files, status=lit(RUNNING))

    def finished(self, files: DataFrame) -> DataFrame:
        """Build log entries with each file's outcome and error details, omitting skipped files."""
        record_count = when(has_outcome(SUCCESS), col("registros"))
        return self._log(
            files.where(~has_outcome(SKIPPED)),
            finished_at=utc_now(),
            status=col("resultado"),
            rows_read=record_count,
            rows_loaded=record_count,
            error_msg=error_message(),
        )

    def aborted(self, files: DataFrame, error: Exception) -> DataFrame:
        """Build log entries marking all ``files`` as failed after a job-level error."""
        reason = lit(f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH])
        return self._log(
            files, finished_at=utc_now(), status=lit(FAILED), error_msg=reason
        )

    def _log(self, files: DataFrame, **values: Column) -> DataFrame:
        values |= {"job_name": lit(JOB_NAME), "started_at": self.started_at}
        passthrough_cols = ("run_id", "empresa", "fecha_carga", "bytes_file")
        defaults = {
            name: lit(None) for name in RUN_LOG.columns if name not in passthrough_cols
        }
        return (
            self.with_run_ids(files)
            .withColumns(defaults | values)
            .selectExpr(*RUN_LOG.columns)
        )
