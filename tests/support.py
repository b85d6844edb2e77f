"""Helpers for building small tables and comparing results. All test data is synthetic."""

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from duebook.model import (
    INBOX_FILES,
    DIMENSIONS,
    FACT,
    LABEL_COLUMNS,
    LEDGER,
    NUMBER_TYPE,
    INBOX_RECORDS,
    RUN_LOG,
    STAGING,
    Table,
)

TABLES = (INBOX_FILES, INBOX_RECORDS, STAGING, FACT, *DIMENSIONS, RUN_LOG, LEDGER)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    NUMBER_TYPE: pa.decimal128(28, 8),
}


def day(number: int) -> date:
    """Return the given day of May 2025; out-of-range numbers roll over into other months."""
    return date(2025, 5, 1) + timedelta(number - 1)


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the export schema of ``table``. Omitted columns are null."""
    types = {
        name: dtype for name, dtype in table.types.items() if name not in LABEL_COLUMNS
    }
    rows = [
        {
            n: Decimal(str(v)) if types[n] == NUMBER_TYPE and v is not None else v
            for n, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({n: _ARROW_TYPES[t] for n, t in types.items()})
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the output of ``arrow_table``."""
    data = arrow_table(table, rows)
    ddl = ", ".join(f"{name} {table.types[name]}" for name in data.schema.names)
    return spark.createDataFrame(data, ddl)


def staging_row(number: int, company: str, contract: str | None, **values) -> dict:
    """Build a staging row with load date ``day(number)``."""
    return {
        "fecha_carga": day(number),
        "empresa": company,
        "numero_contrato": contract,
        **values,
    }


def write_export(folder: Path, rows: dict[Table, Iterable[dict]]) -> str:
    """Write a flat export with the given rows, leaving all other tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            arrow_table(table, rows.get(table, [])), folder / f"{table.name}.parquet"
        )
    return str(folder)


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the exported tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(sql))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result's rows as tuples, sorted with ``sort_rows``."""
    data = result.toArrow() if isinstance(result, DataFrame) else result
    values = (data[name].to_pylist() for name in columns or data.schema.names)
    return sort_rows(zip(*values, strict=True))


def assert_results_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a rounding tolerance for doubles."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(v, 1e-9) if isinstance(v, float) else v for v in expected_row
        )


def evaluate(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression over a ``text`` column containing ``texts``."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [value for (value,) in df.select(expression).collect()]


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def inject_failure(
    monkeypatch, target: type, method: str, after_calls: int, error: BaseException
) -> None:
    """Patch a method to raise ``error`` once, after ``after_calls`` calls."""
    original = getattr(target, method)
    call_counter = count()

    def fail_once(*args, **kwargs):
        if next(call_counter) == after_calls:
            raise error
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, fail_once)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by discarding all shuffle output while the block runs.

    Output is discarded as jobs start, at most once per job, so no stage exhausts its retries.
    """
    context = spark.sparkContext._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    output_tracker = context.env().mapOutputTracker()
    executor_id = context.env().executorId()
    stop_event = Event()

    def drop_shuffle_outputs() -> int:
        loss_count = 0
        seen_jobs = set()
        first_shuffle_id = context.newShuffleId()
        while not stop_event.wait(0.02):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(seen_jobs):
                seen_jobs = active_jobs
                shuffle_ids = range(first_shuffle_id, context.newShuffleId())
                if any(map(output_tracker.getNumAvailableOutputs, shuffle_ids)):
                    output_tracker.removeOutputsOnExecutor(executor_id)
                    loss_count += 1
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result()


def files_under(uri: str) -> set[Path]:
    """Return the Parquet files in a local folder and its subfolders."""
    return set(Path(uri.removeprefix("file:")).rglob("*.parquet"))


def count_spark_jobs(spark: SparkSession) -> int:
    """Return the number of Spark jobs the session has started."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def area_under_roc(scores_and_labels: Sequence[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative; ties count as half."""
    positive = [score for score, label in scores_and_labels if label]
    negative = [score for score, label in scores_and_labels if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
    return u_statistic / (len(positive) * len(negative))
