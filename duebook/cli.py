"""Command-line interface with one subcommand per job, designed to be run by a scheduler.

Commands exit with 1 if any file or slice was rejected, and with 0 otherwise.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.model import SLICE_COLUMNS
from duebook.operators.audit import FAILED, error_message, failure_reason
from duebook.plans.archive import archive_months, compact_logs
from duebook.plans.core_load import load_staged, rebuild_star
from duebook.plans.daily_load import remove_ledger_entries, load_files
from duebook.plans.intake import collect_in_load_order
from duebook.plans.publish import PUBLISHED_TABLES, publish
from duebook.queries.catalog import discover_queries
from duebook.reports.inbox_checks import with_file_errors, find_record_errors
from duebook.session import session_builder
from duebook.settings import Settings
from duebook.sizing import cache_metadata
from duebook.sources.inbox import list_inbox_files, processed_inboxes
from duebook.sources.report_files import inspect_files, read_records
from duebook.sources.warehouse import Warehouse
from duebook.streaming.loads import run_until_idle, build_load_writer

Command = Callable[[SparkSession, Namespace], int]

# Maps query-specific parameters to their command-line flags.
_QUERY_OPTIONS = {"day": "--day", "company": "--company", "number": "--contract"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = session_builder().getOrCreate()
    if "settings" in options:
        options.settings = options.settings.qualified(spark)
    exit_code = options.command(spark, options)
    if getattr(options, "publish", False):
        publish(_open(spark, options), *PUBLISHED_TABLES)
    return exit_code


def _run_init(spark: SparkSession, options: Namespace) -> int:
    """Create the warehouse, either empty or from existing tables."""
    Warehouse.create(spark, options.settings.warehouse, options.origin)
    return 0


def _run_check(spark: SparkSession, options: Namespace) -> int:
    """Validate pending files and report file and record errors without loading any data."""
    files_df = cache_metadata(
        inspect_files(spark, list_inbox_files(options.settings.inboxes))
    )
    validated_df = cache_metadata(with_file_errors(files_df, read_records(files_df)))
    for file in collect_in_load_order(
        validated_df.withColumn("reason", failure_reason())
    ):
        print(f"{file.empresa}\t{file.nombre_archivo}\t{file.reason or 'sound'}")
    invalid_df = validated_df.where("fallo IS NOT NULL")
    if invalid_df.isEmpty():
        return 0
    names_df = invalid_df.select("archivo_id", "empresa", "nombre_archivo")
    errors_df = names_df.join(
        find_record_errors(invalid_df, read_records(invalid_df)), "archivo_id"
    )
    report_df = errors_df.orderBy("archivo_id", "posicion").drop(
        "archivo_id", "registro_id"
    )
    _show_or_write(report_df, options)
    return 1


def _run_load(spark: SparkSession, options: Namespace) -> int:
    """Load all pending files from the inboxes."""
    files = list_inbox_files(options.settings.inboxes, options.today)
    return _show_file_report(
        load_files(_open(spark, options), files, options.settings.processed)
    )


def _run_watch(spark: SparkSession, options: Namespace) -> int:
    """Load files as they arrive."""
    settings, exit_codes = options.settings, {0}

    def after_batch(report_df: DataFrame) -> None:
        exit_codes.add(_show_file_report(report_df))
        # With --once, main() publishes after the stream stops, as it does for batch commands.
        if options.publish and not options.once:
            publish(_open(spark, options), *PUBLISHED_TABLES)

    warehouse = _open(spark, options)
    writer = build_load_writer(
        warehouse, settings.inboxes, settings.processed, on_report=after_batch
    )
    if options.once:
        run_until_idle(writer)
    else:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    return max(exit_codes)


def _run_reload(spark: SparkSession, options: Namespace) -> int:
    """Reload all processed files into a new warehouse."""
    files = list_inbox_files(
        processed_inboxes(options.settings.inboxes, options.settings.processed)
    )
    return _show_file_report(load_files(Warehouse.create(spark, options.into), files))


def _run_forget(spark: SparkSession, options: Namespace) -> int:
    """Remove a file's ledger entries so that it is reloaded if it is resubmitted."""
    removed_count = remove_ledger_entries(
        _open(spark, options), options.company, options.file_name
    )
    print(f"{removed_count} ledger entries removed")
    return 0


def _run_load_staged(spark: SparkSession, options: Namespace) -> int:
    """Load staged slices into the star schema, optionally filtered by company or day."""
    return _show_slice_report(
        load_staged(_open(spark, options), options.company, options.day)
    )


def _run_rebuild(spark: SparkSession, options: Namespace) -> int:
    """Rebuild the entire star schema from staging data only."""
    return _show_slice_report(rebuild_star(_open(spark, options)))


def _run_publish(spark: SparkSession, options: Namespace) -> int:
    """Publish the detail, masked detail, summary and calendar tables."""
    publish(_open(spark, options), *PUBLISHED_TABLES, days=options.day)
    return 0


def _run_archive(spark: SparkSession, options: Namespace) -> int:
    """Archive old months of the staging and fact tables, and compact the logs."""
    warehouse = _open(spark, options)
    archive = Warehouse(spark, options.into)
    archived_counts = archive_months(warehouse, archive, keep_from=options.keep_from)
    compact_logs(warehouse)
    for table, row_count in archived_counts.items():
        print(f"{table}: {row_count} rows archived")
    return 0


def _run_unused(spark: SparkSession, options: Namespace) -> int:
    """List warehouse folders that contain superseded data or abandoned writes."""
    for folder in _open(spark, options).unused_folders():
        print(folder)
    return 0


def _run_query(spark: SparkSession, options: Namespace) -> int:
    """Run a named read-only query against a warehouse or export."""
    query = discover_queries()[options.name]
    query_kwargs = {name: getattr(options, name) for name in _QUERY_OPTIONS}
    query_kwargs = {
        name: value for name, value in query_kwargs.items() if value is not None
    }
    for name in query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} does not take {_QUERY_OPTIONS[name]}")
    _show_or_write(query(spark, options.folder, **query_kwargs), options)
    return 0


def _open(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.settings.warehouse)
    if not warehouse.exists():
        raise SystemExit(
            f"no warehouse in {warehouse.root}; start one with 'duebook init'"
        )
    return warehouse


def _show_or_write(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _show_file_report(report_df: DataFrame) -> int:
    files = collect_in_load_order(report_df.withColumn("reason", error_message()))
    for file in files:
        reason = f" ({file.reason})" if file.resultado == FAILED else ""
        print(f"{file.empresa}\t{file.nombre_archivo}\t{file.resultado}{reason}")
    return int(any(file.resultado == FAILED for file in files))


def _show_slice_report(report_df: DataFrame) -> int:
    slices = sorted(report_df.select(*SLICE_COLUMNS, "registros", "fallo").collect())
    for day, company, row_count, error in slices:
        status = f"refused ({error})" if error else "loaded"
        print(f"{company}\t{day}\t{row_count} rows\t{status}")
    return int(any(row.fallo for row in slices))


def _read_settings(path: str) -> Settings:
    try:
        return Settings.read(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        name: str, command: Command, with_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if with_settings:
            subparser.add_argument(
                "settings", type=_read_settings, help="the TOML settings file"
            )
        return subparser

    add_command("init", _run_init).add_argument(
        "--origin", help="a folder of tables to copy"
    )
    check = add_command("check", _run_check)

    load = add_command("load", _run_load)
    load.add_argument("--today", help="the day of undated files", **date_kwargs)

    watch = add_command("watch", _run_watch)
    watch.add_argument(
        "--every", default="1 minute", help="how often to look (%(default)s)"
    )
    watch.add_argument(
        "--once", action="store_true", help="stop when nothing new is waiting"
    )

    add_command("reload", _run_reload).add_argument(
        "--into", required=True, help="the new warehouse's folder"
    )

    forget = add_command("forget", _run_forget)
    forget.add_argument("company")
    forget.add_argument("file_name")

    staged = add_command("load-staged", _run_load_staged)
    staged.add_argument("--company", help="only this company's slices")
    staged.add_argument("--day", help="only this day's slices", **date_kwargs)

    for job_parser in (load, watch, staged, add_command("rebuild", _run_rebuild)):
        job_parser.add_argument(
            "--publish", action="store_true", help="then refresh the published tables"
        )
    add_command("publish", _run_publish).add_argument(
        "--day", action="append", help="only this day", **date_kwargs
    )

    archive = add_command("archive", _run_archive)
    archive.add_argument("--into", required=True, help="the archive's folder")
    archive.add_argument(
        "--keep-from", help="a day of the first month that stays", **date_kwargs
    )

    add_command("unused", _run_unused)

    query = add_command("query", _run_query, with_settings=False)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument(
        "folder", help="a warehouse, or a folder with one Parquet table per name"
    )
    query.add_argument("--day", help="the day for detail_for_day", **date_kwargs)
    query.add_argument("--company", help="the company for contract_lookup")
    query.add_argument(
        "--contract", dest="number", help="the number for contract_lookup"
    )

    for report_parser in (check, query):
        report_parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        report_parser.add_argument(
            "--rows", type=int, default=50, help="rows to show (%(default)s)"
        )
    return parser
