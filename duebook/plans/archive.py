"""Move old months from the live tables to a separate archive warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from duebook.functions.money import total
from duebook.model import FACT, LEDGER, RUN_LOG, STAGING, Table
from duebook.session import run_concurrently
from duebook.sources.warehouse import PendingWrite, Warehouse, no_rows


class ArchiveMismatchError(RuntimeError):
    """Raised when the control totals of an archived copy do not match the source."""


def to_archive_table(table: Table) -> Table:
    """Return the archive definition of a sliced table, with an added month partition column."""
    return Table(table.name, {**table.types, "mes": "date"}, ("mes", *table.slice_by))


def archive_months(
    warehouse: Warehouse,
    archive: Warehouse,
    tables: Sequence[Table] = (STAGING, FACT),
    keep_from: date | None = None,
) -> dict[str, int]:
    """Archive all months before that of ``keep_from`` and return the moved row count per table.

    By default only each table's latest month is retained. The copies are read back and verified
    before any live table changes. They overwrite matching slices in the archive, so reruns and
    redelivered days do not create duplicates.
    """
    jobs = (
        partial(_prepare_move, warehouse, archive, table, keep_from) for table in tables
    )
    if moves := [move for move in run_concurrently(warehouse.spark, *jobs) if move]:
        archive.install(*(move.copy for move in moves))
        warehouse.install(*(move.remainder for move in moves))
    return {move.copy.table.name: move.rows for move in moves}


def compact_logs(warehouse: Warehouse) -> None:
    """Compact the ledger and the run log, which gain a small file per load, into one file each."""
    logs = filter(warehouse.holds, (LEDGER, RUN_LOG))
    warehouse.install(
        *(warehouse.write(log, warehouse.read(log).coalesce(1)) for log in logs)
    )


@dataclass(frozen=True)
class _PendingMove:
    """A table's verified archive copy and the matching live-table deletion, both uncommitted."""

    copy: PendingWrite
    remainder: PendingWrite
    rows: int


def _prepare_move(
    warehouse: Warehouse, archive: Warehouse, table: Table, keep_from: date | None
) -> _PendingMove | None:
    live_df = warehouse.read(table)
    live_totals = _compute_control_totals(live_df, table)
    cutoff = (
        keep_from or max((day for day, _ in live_totals), default=date.min)
    ).replace(day=1)
    expired_slices = {
        key: totals for key, totals in live_totals.items() if key[0] < cutoff
    }
    if not expired_slices:
        return None

    is_expired = col("fecha_carga") < cutoff
    archive_table = to_archive_table(table)
    expired_df = live_df.where(is_expired).withColumn(
        "mes", trunc("fecha_carga", "month")
    )
    archive_write = archive.write(
        archive_table,
        expired_df,
        [(key[0].replace(day=1), *key) for key in expired_slices],
    )
    archived_df = archive.read_draft(archive_write)
    if (
        mismatches := expired_slices.items()
        - _compute_control_totals(archived_df, table).items()
    ):
        raise ArchiveMismatchError(
            f"{table.name}: the copy of {len(mismatches)} slices differs"
        )
    live_write = warehouse.write(table, no_rows(warehouse.spark, table), expired_slices)
    return _PendingMove(
        archive_write, live_write, sum(count for count, _ in expired_slices.values())
    )


def _compute_control_totals(df: DataFrame, table: Table) -> dict[tuple, tuple]:
    """Return the row count and total balance of each slice."""
    totals_df = df.groupBy(*table.slice_by).agg(F.count("*"), total("monto_por_cobrar"))
    return {row[:2]: row[2:] for row in totals_df.collect()}
