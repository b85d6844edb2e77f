"""End-to-end jobs run on a trial warehouse: loads, restarts, rebuilds and archiving."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    trunc,
    when,
)

from duebook.functions.money import zero_if_null, total
from duebook.model import (
    CLIENT,
    COMPANY_DAY_COLUMNS,
    CONTRACT,
    DEVICE,
    DISTRIBUTOR,
    FACT,
    LABEL_COLUMNS,
    LEDGER,
    NUMBER_COLUMNS,
    RUN_LOG,
    SLICE_COLUMNS,
    STAGING,
    TEAM,
    Table,
)
from duebook.operators.audit import FAILED, SUCCESS, has_outcome
from duebook.operators.faults import ERROR_LOCATION_COLUMNS
from duebook.operators.slices import in_slices
from duebook.operators.star import Star
from duebook.plans.archive import archive_months, to_archive_table
from duebook.plans.core_load import load_staged, rebuild_star
from duebook.plans.daily_load import LoadJob
from duebook.plans.intake import stage_files
from duebook.plans.publish import publish, publish_view
from duebook.plans.replay import delivered, load_delivered_files, deliver_and_load
from duebook.reports.collecting import LOCKED
from duebook.reports.detail import DETAIL
from duebook.reports.portfolio import SUMMARY
from duebook.reports.reconciliation import summarize_load_changes
from duebook.sizing import cache_metadata
from duebook.sources.inbox import list_inbox_files
from duebook.sources.warehouse import Warehouse, open_tables


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered reports into staging and the star schema, and return each file's outcome."""
    outcomes = deliver_and_load(Warehouse.trial(spark, folder), folder)
    rows_loaded = when(has_outcome(SUCCESS), col("registros")).alias("filas")
    file_columns = ("archivo_id", "empresa", "nombre_archivo", "fecha_carga")
    return outcomes.select(*file_columns, "resultado", rows_loaded)


def daily_load_to_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load, then publish the class summary for the full history."""
    warehouse = Warehouse.trial(spark, folder)
    deliver_and_load(warehouse, folder)
    return publish(warehouse, SUMMARY)[0]


def daily_load_to_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load, publish detail for the affected days, and return the loaded slices."""
    warehouse = Warehouse.trial(spark, folder)
    loaded_slices = (
        deliver_and_load(warehouse, folder)
        .where(has_outcome(SUCCESS))
        .select(*SLICE_COLUMNS)
    )
    (detail,) = publish(
        warehouse, DETAIL, days={day for day, _ in loaded_slices.collect()}
    )
    return in_slices(detail, loaded_slices)


def daily_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load after the dimension merge, rerun it, and count stored rows per slice."""
    initial_warehouse = Warehouse.trial(spark, folder)
    with delivered(spark, folder) as deliveries:
        interrupted_job = LoadJob(
            initial_warehouse, list_inbox_files(deliveries.inboxes)
        )
        interrupted_job.start()
        interrupted_job.stage_and_merge()
        warehouse = Warehouse(spark, initial_warehouse.root)
        load_delivered_files(warehouse, deliveries)

    staging_counts = _count_rows_per_slice(warehouse.read(STAGING), "filas_staging")
    fact_counts = _count_rows_per_slice(Star.of(warehouse).rows(), "filas_fact")
    file_counts = _count_rows_per_slice(
        warehouse.read(LEDGER).where(isnotnull("fecha_carga")), "archivos"
    )
    return (
        staging_counts.join(fact_counts, COMPANY_DAY_COLUMNS, "full")
        .join(file_counts, COMPANY_DAY_COLUMNS, "full")
        .fillna(0)
    )


def daily_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same files twice, and return both outcomes and each slice's fact row count."""
    root = Warehouse.trial(spark, folder).root
    first_run = deliver_and_load(Warehouse(spark, root), folder)
    second_run = deliver_and_load(Warehouse(spark, root), folder)
    fact_counts = _count_rows_per_slice(
        Star.of(Warehouse(spark, root)).rows(), "filas_fact"
    )
    return (
        first_run.withColumnRenamed("resultado", "primera")
        .join(
            second_run.select("archivo_id", col("resultado").alias("segunda")),
            "archivo_id",
        )
        .join(fact_counts, COMPANY_DAY_COLUMNS, "left")
        .select("archivo_id", "primera", "segunda", "filas_fact")
        .fillna(0, ["filas_fact"])
    )


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load, and return the attempts that it added to the run log."""
    warehouse = Warehouse.trial(spark, folder)
    files = deliver_and_load(warehouse, folder).select("archivo_id", "run_id")
    runs = warehouse.read(RUN_LOG).drop("started_at", "finished_at")
    return files.join(runs, "run_id").select("archivo_id", *runs.columns)


def failed_load_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load, and return each failed file's error location and logged message."""
    warehouse = Warehouse.trial(spark, folder)
    failed_files = deliver_and_load(warehouse, folder).where(has_outcome(FAILED))
    errors = failed_files.join(
        warehouse.read(RUN_LOG).select("run_id", "error_msg"), "run_id"
    )
    file_columns = ("archivo_id", "empresa", "nombre_archivo")
    return errors.select(*file_columns, "fallo", *ERROR_LOCATION_COLUMNS, "error_msg")


def published_tables_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish detail and summary initially and after each daily load; return counts per refresh."""
    warehouse = Warehouse.trial(spark, folder)
    group_keys = [*SLICE_COLUMNS, "clasificacion"]

    def refresh(refresh_number: int) -> DataFrame:
        summary, detail = publish(warehouse, SUMMARY, DETAIL)
        counts = detail.groupBy(*group_keys).agg(
            count("*").alias("filas_detalle"),
            count_if(col("estado_dispositivo") == LOCKED).alias("bloqueados"),
        )
        metrics = summary.join(counts, group_keys, "left").fillna(
            0, ["filas_detalle", "bloqueados"]
        )
        return cache_metadata(
            metrics.select(lit(refresh_number).alias("refresco"), "*")
        )

    refreshes = [refresh(0)]
    with delivered(spark, folder) as deliveries:
        for day in sorted(
            {file.fecha_recibido for file in list_inbox_files(deliveries.inboxes)}
        ):
            load_delivered_files(warehouse, deliveries, day)
            refreshes.append(refresh(len(refreshes)))
    return reduce(DataFrame.union, refreshes)


def ingest_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every readable report into its staging slice, and return the full staging table."""
    warehouse = Warehouse.trial(spark, folder)
    with delivered(spark, folder) as deliveries:
        stage_files(warehouse, list_inbox_files(deliveries.inboxes))
    return warehouse.read(STAGING)


def reload_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries into an empty warehouse, and aggregate the fact table by slice."""
    warehouse = Warehouse.trial(spark)
    loads = (
        deliver_and_load(warehouse, folder)
        .where(has_outcome(SUCCESS))
        .groupBy(*COMPANY_DAY_COLUMNS)
        .agg(
            count("*").alias("cargas"),
            max_by("archivo_id", "orden").alias("archivo_id"),
        )
    )
    fact_totals = (
        Star.of(warehouse)
        .rows()
        .groupBy(*COMPANY_DAY_COLUMNS)
        .agg(
            count("*").alias("contratos"),
            count_distinct(CLIENT.key).alias("clientes"),
            total("monto_por_cobrar").alias("total_por_cobrar"),
            total("valor_en_mora").alias("total_mora"),
        )
    )
    return (
        loads.join(fact_totals, COMPANY_DAY_COLUMNS, "left")
        .fillna(0, ["contratos", "clientes"])
        .withColumns(
            {name: zero_if_null(name) for name in ("total_por_cobrar", "total_mora")}
        )
    )


def core_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load staged slices into the star schema, and return the new fact rows with natural keys."""
    warehouse = Warehouse.trial(spark, folder)
    accepted_slices = load_staged(warehouse).where(isnull("fallo"))
    loaded_star = Star.of(warehouse).in_named_slices(accepted_slices)
    dimensions = (CONTRACT, CLIENT, DEVICE, DISTRIBUTOR, TEAM)
    # Two natural keys collide with fact columns, so alias each key to its dimension's name.
    fact_rows = loaded_star.rows(
        {dim: [col(dim.natural_key).alias(dim.name)] for dim in dimensions}
    )
    natural_keys = (col(dim.name).alias(dim.natural_key) for dim in dimensions)
    return fact_rows.select(
        *SLICE_COLUMNS, *natural_keys, *NUMBER_COLUMNS, "plazo", *LABEL_COLUMNS
    )


def fact_slice_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load staged slices into a copy of the fact table, and compare each slice before and after."""
    warehouse = _create_trial_warehouse(spark, folder, FACT)
    load_results = load_staged(warehouse)
    return summarize_load_changes(
        Star.of(open_tables(spark, folder)), Star.of(warehouse), load_results
    )


def core_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from staging, publish detail and summary, and return the detail."""
    warehouse = Warehouse.trial(spark, folder)
    rebuild_star(warehouse)
    star = Star.of(warehouse)
    publish_view(star, SUMMARY)
    return publish_view(star, DETAIL)


def archive_old_months(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all but the latest month of staging and fact, and summarize by month and location."""
    warehouse = _create_trial_warehouse(spark, folder, STAGING, FACT)
    archive = Warehouse.trial(spark)
    archive_months(warehouse, archive)
    summaries = []
    for table in (STAGING, FACT):
        summaries.append(_summarize_by_month(warehouse.read(table), table, "live"))
        summaries.append(
            _summarize_by_month(archive.read(to_archive_table(table)), table, "archive")
        )
    return reduce(DataFrame.unionByName, summaries)


def _create_trial_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a trial warehouse with copies of ``tables``, so they are not read from ``folder``."""
    warehouse = Warehouse.trial(spark, folder)
    warehouse.install(
        *(warehouse.write(table, warehouse.read(table)) for table in tables)
    )
    return warehouse


def _count_rows_per_slice(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*COMPANY_DAY_COLUMNS).agg(count("*").alias(name))


def _summarize_by_month(rows: DataFrame, table: Table, place: str) -> DataFrame:
    month = trunc("fecha_carga", "month").alias("mes")
    return rows.groupBy(
        lit(table.name).alias("tabla"), month, lit(place).alias("destino")
    ).agg(
        count("*").alias("filas"),
        count_distinct("fecha_carga").alias("dias"),
        total("monto_por_cobrar").alias("total_por_cobrar"),
    )
