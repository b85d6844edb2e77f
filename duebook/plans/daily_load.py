"""Daily load of inbox files into staging, the dimensions, the fact table, the ledger and the run log.

All pending files are loaded in one batch, with the same result as loading them sequentially. This
works because a file's outcome depends only on its own content and on earlier duplicate deliveries,
so it is known up front. Each table is then written once, regardless of the number of files.

The load makes three commits: the running log entries, then staging, then the dimensions, fact,
ledger and outcomes together. The ledger is committed last and every earlier step is idempotent,
so a load interrupted at any point can be completed by rerunning it.
"""

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.ordering import LoadOrder
from duebook.model import (
    COMPANY,
    DIMENSIONS,
    LEDGER,
    RUN_LOG,
    SLICE_COLUMNS,
    STAGING,
    Table,
)
from duebook.operators.audit import SUCCESS, Attempts, has_outcome, build_ledger_entries
from duebook.plans.core_load import PendingStarLoad
from duebook.plans.intake import (
    IngestionResult,
    build_skipped_report,
    build_file_report,
    identify_files,
    collect_in_load_order,
    ingest_files,
)
from duebook.session import run_concurrently
from duebook.sources.inbox import InboxFile, archive_file
from duebook.sources.warehouse import PendingWrite, Warehouse

log = logging.getLogger(__name__)


def load_files(
    warehouse: Warehouse, files: Sequence[InboxFile], archive_dir: str | None = None
) -> DataFrame:
    """Load ``files`` in order and, if ``archive_dir`` is given, archive the successful ones there.

    Files already in the ledger are skipped. An invalid file fails alone and stays in its inbox.
    Returns one row per file, with ``FILE_REPORT_COLUMNS``, ``ERROR_LOCATION_COLUMNS`` and ``run_id``.
    """
    job = LoadJob(warehouse, files)
    report = job.run()
    for file, outcome in zip(files, collect_in_load_order(report), strict=True):
        log.info("%s %s: %s", file.empresa, file.nombre_archivo, outcome.resultado)
        if archive_dir and outcome.resultado == SUCCESS:
            archive_file(file, archive_dir)
    return job.attempts.with_run_ids(report)


def remove_ledger_entries(warehouse: Warehouse, company: str, file_name: str) -> int:
    """Delete a file's ledger entries so it can be reloaded, and return the number deleted."""
    ledger = warehouse.read(LEDGER)
    matches_file = (col("empresa") == company) & (col("nombre_archivo") == file_name)
    if entry_count := ledger.where(matches_file).count():
        warehouse.replace(LEDGER, ledger.where(~matches_file))
    return entry_count


class LoadJob:
    """Loads a batch of files in three steps, each ending with a warehouse commit."""

    def __init__(self, warehouse: Warehouse, files: Sequence[InboxFile]):
        self._warehouse = warehouse
        self._id = uuid.uuid4().hex
        self.attempts, self._files = run_concurrently(
            warehouse.spark,
            lambda: Attempts.after(warehouse.read(RUN_LOG)),
            lambda: identify_files(warehouse.spark, files, warehouse.read(LEDGER)),
        )
        self._new_files = self._files.where("NOT in_ledger")

    def run(self) -> DataFrame:
        """Run all steps if there are new files. Failures are logged and re-raised."""
        if self._new_files.isEmpty():
            return build_skipped_report(self._files)
        self.start()
        try:
            return self.finish(*self.stage_and_merge())
        except Exception as error:
            self._log_breakdown(error)
            raise

    def start(self) -> None:
        """Mark every file not yet in the ledger as running in the run log."""
        self._warehouse.install(
            self._entries(RUN_LOG, self.attempts.running(self._new_files))
        )

    def stage_and_merge(self) -> tuple[IngestionResult, PendingStarLoad | None]:
        """Overwrite the staging partitions and merge accepted files into pending dimension writes."""
        ingestion = ingest_files(self._warehouse, self._files)
        star_load = None
        accepted_files = ingestion.files.where(has_outcome(SUCCESS)).select(
            "archivo_id", "empresa"
        )
        if file_ids := [file.archivo_id for file in accepted_files.collect()]:
            rows = ingestion.rows.where(col("archivo_id").isin(file_ids))
            # Take companies from the file metadata, since even a file with no records can add one.
            sources = dict.fromkeys(DIMENSIONS, rows) | {COMPANY: accepted_files}
            star_load = PendingStarLoad(
                self._warehouse, sources, LoadOrder.by_position("archivo_id")
            )
        self._warehouse.install(*ingestion.drafts.values(), keep_drafts=True)
        return ingestion, star_load

    def finish(
        self, ingestion: IngestionResult, star_load: PendingStarLoad | None
    ) -> DataFrame:
        """Commit dimensions, fact partitions, ledger entries and outcomes, and return the report."""
        warehouse = self._warehouse

        def write_outcomes() -> tuple[DataFrame, PendingWrite]:
            report = build_file_report(ingestion.files)
            return report, self._entries(RUN_LOG, self.attempts.finished(report))

        def write_ledger() -> PendingWrite:
            return self._entries(
                LEDGER, build_ledger_entries(warehouse.read(LEDGER), ingestion.files)
            )

        write_tasks = (
            [lambda: self._write_fact(ingestion, star_load), write_ledger]
            if star_load
            else []
        )
        (report, run_log_write), *writes = run_concurrently(
            warehouse.spark, write_outcomes, *write_tasks
        )
        warehouse.install(
            *(star_load.dimensions.values() if star_load else ()),
            *writes,
            run_log_write,
        )
        return report

    def _write_fact(
        self, ingestion: IngestionResult, star_load: PendingStarLoad
    ) -> PendingWrite:
        """Write each fact partition from its last accepted file.

        The file is read from staging, or from its pending write if a later rejected file replaced it.
        """
        last_accepted, last_staged = {}, {}
        for file in collect_in_load_order(
            ingestion.files.select("orden", *SLICE_COLUMNS, "resultado")
        ):
            if file.orden in ingestion.drafts:
                last_staged[file.fecha_carga, file.empresa] = file.orden
            if file.resultado == SUCCESS:
                last_accepted[file.fecha_carga, file.empresa] = file.orden
        staged_partitions = [
            key for key, order in last_accepted.items() if last_staged[key] == order
        ]
        superseded = (
            ingestion.drafts[order]
            for key, order in last_accepted.items()
            if last_staged[key] != order
        )
        rows = self._warehouse.read_slices(STAGING, staged_partitions)
        rows = reduce(
            DataFrame.union, map(self._warehouse.read_draft, superseded), rows
        )
        return star_load.write_fact(rows, last_accepted.keys())

    def _log_breakdown(self, error: Exception) -> None:
        """Log the attempts as failed, unless a commit has started, which the next job will complete."""
        try:
            if self._warehouse.is_settled():
                runs = self.attempts.aborted(self._new_files, error)
                self._warehouse.install(self._entries(RUN_LOG, runs))
        except Exception:
            log.exception(
                "could not log the failure of the load, so its attempts stay running"
            )

    def _entries(self, table: Table, rows: DataFrame) -> PendingWrite:
        """Write this load's part file for the ledger or the run log."""
        return self._warehouse.write_part(table, rows, f"load-{self._id}")
