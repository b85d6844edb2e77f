"""Reports on the run log and the ledger, for monitoring the daily load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    substring,
)

from duebook.operators.audit import MAX_ERROR_LENGTH, SUCCESS
from duebook.operators.numbering import number_rows


def duration_seconds() -> Column:
    """Return the run duration in fractional seconds, or null while it is running."""
    return (col("finished_at") - col("started_at")).cast("decimal(20,6)").cast("double")


def list_runs(runs: DataFrame) -> DataFrame:
    """List load attempts in ``run_id`` order, with their status, row count, duration and error."""
    return runs.select(
        "run_id",
        "empresa",
        "fecha_carga",
        "status",
        "rows_loaded",
        duration_seconds().alias("duracion_s"),
        substring("error_msg", 1, MAX_ERROR_LENGTH).alias("error_msg"),
    ).orderBy("run_id")


def get_latest_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent load attempts, ranked newest first."""
    latest_runs = runs.orderBy(desc("run_id")).limit(limit)
    return latest_runs.select(
        "run_id",
        row_number().over(Window.orderBy(desc("run_id"))).alias("puesto"),
        "empresa",
        "status",
        "rows_loaded",
        duration_seconds().alias("duracion_s"),
        "error_msg",
    )


def list_loaded_files(ledger: DataFrame) -> DataFrame:
    """Number ledger entries in processing order, flagging each slice's current file and duplicate content."""
    numbered = number_rows(ledger, "orden", ["procesado_at", "id"])
    last_slice_position = F.max("orden").over(
        Window.partitionBy("empresa", "fecha_carga")
    )
    first_hash_position = F.min("orden").over(
        Window.partitionBy("empresa", "hash_archivo")
    )
    return numbered.select(
        "id",
        "orden",
        "empresa",
        "nombre_archivo",
        "fecha_carga",
        "filas",
        "procesado_at",
        (isnotnull("fecha_carga") & (col("orden") == last_slice_position)).alias(
            "vigente"
        ),
        (col("orden") > first_hash_position).alias("repetido"),
    )


def find_missing_loads(runs: DataFrame) -> DataFrame:
    """Return each company's dates without a successful load, with the last attempt if any.

    A load is expected daily, from the company's first load date to the latest one across all runs.
    """
    loads = runs.dropna(subset=["empresa", "fecha_carga"])
    attempts = loads.groupBy("empresa", "fecha_carga").agg(
        count("*").alias("intentos"),
        bool_or(col("status") == SUCCESS).alias("loaded"),
        F.max(struct("run_id", "status", "error_msg")).alias("last"),
    )
    last_load_date = loads.agg(F.max("fecha_carga")).scalar()
    expected = (
        loads.groupBy("empresa")
        .agg(F.min("fecha_carga").alias("first_day"))
        .withColumn("days", sequence("first_day", last_load_date))
        .select("empresa", explode("days").alias("fecha_carga"))
    )
    return (
        expected.join(attempts, ["empresa", "fecha_carga"], "left")
        .where("loaded IS NOT TRUE")
        .select(
            "empresa",
            "fecha_carga",
            coalesce("intentos", lit(0)).alias("intentos"),
            col("last.run_id").alias("ultimo_run_id"),
            col("last.status").alias("ultimo_status"),
            col("last.error_msg").alias("ultimo_error"),
        )
    )
