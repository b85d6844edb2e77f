"""Streaming ingestion of report files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from duebook.plans.daily_load import load_files
from duebook.sources.inbox import Inbox, InboxFile, is_waiting
from duebook.sources.warehouse import Warehouse
from duebook.streaming.arrivals import read_inbox_stream
from duebook.streaming.sinks import checkpoint_path

STREAM = "inbox"


def build_load_writer(
    warehouse: Warehouse,
    inboxes: Sequence[Inbox],
    processed_dir: str,
    files_per_batch: int = 1000,
    on_report: Callable[[DataFrame], None] = lambda report: None,
) -> DataStreamWriter:
    """Build a writer that runs the daily load on each micro-batch of new files.

    Each load report is passed to ``on_report``. A failed file is not retried until it changes. If
    Spark replays a batch after a crash, files already loaded have either left the inbox or are
    skipped based on the ledger, so none is loaded twice.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        files = sorted(
            filter(is_waiting, (InboxFile(*row) for row in batch_df.collect()))
        )
        on_report(
            load_files(Warehouse(warehouse.spark, warehouse.root), files, processed_dir)
        )

    writer = read_inbox_stream(
        warehouse.spark, inboxes, files_per_batch
    ).writeStream.foreachBatch(load_batch)
    return writer.option("checkpointLocation", checkpoint_path(warehouse, STREAM))


def run_until_idle(writer: DataStreamWriter) -> None:
    """Start a streaming query, process all available data, then stop it."""
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
