"""Publish denormalized tables for analysts and dashboards, as views or as files."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from duebook.functions.days import date_filter
from duebook.model import FACT, Table
from duebook.operators.lookup import attach_lazily, attach_repeating
from duebook.operators.star import ROW_ID_COLUMNS, Star
from duebook.reports.calendar import CALENDAR, calendar
from duebook.reports.detail import (
    DETAIL,
    LOOKUP_COLUMNS,
    MASKED_DETAIL,
    contract_detail,
    masked_detail,
)
from duebook.reports.portfolio import SUMMARY, class_summary
from duebook.session import run_concurrently, with_defaults
from duebook.sources.warehouse import PendingWrite, WarehouseReader, Warehouse

PUBLISHED_TABLES = {
    DETAIL: contract_detail,
    MASKED_DETAIL: masked_detail,
    SUMMARY: class_summary,
    CALENDAR: calendar,
}

_WRITE_SETTINGS = {
    # Each task covers only a few dates of a large fact table. One open writer per date avoids sorting
    # wide rows by date, which spills several times the output size. Past this limit, Spark sorts the rest.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Denormalized tables repeat dimension strings for every date, and each refresh rewrites them.
    "spark.sql.parquet.compression.codec": "zstd",
}


def publish_view(star: Star, table: Table) -> DataFrame:
    """Register one of ``PUBLISHED_TABLES`` as a temporary view and return it.

    No data is copied, and no fact rows are read until the view is queried. Date filters are pushed
    down to prune fact partitions. Use ``publish`` to expose the table to other sessions and tools.
    """
    view = PUBLISHED_TABLES[table](Star(star.fact, star.tables, attach_lazily))
    view.createOrReplaceTempView(table.name)
    return view


def publish(
    warehouse: Warehouse, *tables: Table, days: Collection[date] | None = None
) -> list[DataFrame]:
    """Build the given ``PUBLISHED_TABLES`` from the star schema, commit them together and read them back.

    Each is stored at its ``Warehouse.location``, where any Parquet reader sees only current rows.
    If ``days`` is given, date-partitioned tables are refreshed for those dates only. Their other
    partitions keep the dimension values from when they were last published.
    """
    reader = WarehouseReader(
        with_defaults(warehouse.spark, _WRITE_SETTINGS), warehouse.root
    )
    fact = reader.read(FACT)

    def write_table(table: Table) -> PendingWrite:
        join = partial(
            attach_repeating, spread_by=ROW_ID_COLUMNS, regroup_by=table.slice_by
        )
        star, partitions = Star(fact, reader, join), None
        if days is not None and table.slice_by:
            star = star.where(date_filter(days))
            partitions = [(day,) for day in days]
        columns = LOOKUP_COLUMNS.get(table)
        batches = star.in_parts(columns, warehouse.new_draft()) if columns else [star]
        return warehouse.write(table, map(PUBLISHED_TABLES[table], batches), partitions)

    warehouse.install(
        *run_concurrently(
            warehouse.spark, *(partial(write_table, table) for table in tables)
        )
    )
    return [warehouse.read(table) for table in tables]
