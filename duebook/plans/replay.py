"""Replay deliveries stored as tables by writing them to real inboxes and loading them from there.

Everything runs in a sandbox warehouse in the shared scratch folder; the source tables are never
modified. Use this as a dry run before loading a backlog or restarting a load.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.model import INBOX_FILES, INBOX_RECORDS
from duebook.plans.daily_load import load_files
from duebook.sources.deliveries import (
    DeliveryInboxes,
    write_deliveries,
    with_delivery_ids,
)
from duebook.sources.inbox import list_inbox_files
from duebook.sources.scratch import get_scratch_folder
from duebook.sources.warehouse import Warehouse, open_tables


@contextmanager
def delivered(spark: SparkSession, folder: str) -> Iterator[DeliveryInboxes]:
    """Yield temporary inboxes holding all deliveries stored in ``folder``, and delete them on exit."""
    tables = open_tables(spark, folder)
    with get_scratch_folder(spark).temporary_entry("inboxes") as root:
        yield write_deliveries(
            tables.read(INBOX_FILES), tables.read(INBOX_RECORDS), root
        )


def load_delivered_files(
    warehouse: Warehouse, deliveries: DeliveryInboxes, day: date | None = None
) -> DataFrame:
    """Load all files, or only those received on ``day``, and return the report with ``archivo_id``."""
    files = [
        file
        for file in list_inbox_files(deliveries.inboxes)
        if day in (None, file.fecha_recibido)
    ]
    return with_delivery_ids(
        load_files(warehouse, files, f"{deliveries.root}/processed")
    )


def deliver_and_load(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write the deliveries in ``folder`` to inboxes and load them; see ``load_delivered_files``."""
    with delivered(warehouse.spark, folder) as deliveries:
        return load_delivered_files(warehouse, deliveries)
