"""Tests for publishing a long history without sorting or shuffling it. Client data is synthetic."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from duebook.model import CLIENT, COMPANY, DIMENSIONS, FACT, Table
from duebook.operators.lookup import Lookup, split_for_broadcast
from duebook.operators.star import Star
from duebook.plans.publish import PUBLISHED_TABLES, publish
from duebook.reports.detail import DETAIL, MASKED_DETAIL
from duebook.reports.portfolio import SUMMARY
from duebook.sizing import BROADCAST_BYTES_SETTING
from duebook.sources.warehouse import Warehouse
from tests.support import day, files_under, count_spark_jobs

MEMBERS, DAYS = 12_000, 16
ROWS = MEMBERS * DAYS


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> str:
    """Write a date-ordered export with a hot client key, null keys and unmatched keys."""
    export_dir = tmp_path_factory.mktemp("history")

    def write_table(table: Table, row_count: int, expressions: dict[str, str]) -> None:
        columns = (
            f"CAST({expressions.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in table.types.items()
        )
        path = f"{export_dir}/{table.name}.parquet"
        spark.range(0, row_count, 1, 4).selectExpr(*columns).write.parquet(path)

    for dimension in DIMENSIONS:
        string_columns = (
            name for name, dtype in dimension.types.items() if dtype == "string"
        )
        expressions = {name: f"md5(id || '{name}')" for name in string_columns} | {
            dimension.key: "id"
        }
        write_table(
            dimension, 1 if dimension is COMPANY else MEMBERS - 100, expressions
        )
    key_expr = f"(id % {MEMBERS})"
    expressions = {dimension.key: key_expr for dimension in DIMENSIONS} | {
        COMPANY.key: "0",
        CLIENT.key: f"CASE {key_expr} % 9 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE {key_expr} END",
        "fecha_carga": f"DATE '{day(1)}' + int(id DIV {MEMBERS})",
        "numero_contrato": key_expr,
        "monto_por_cobrar": "id",
    }
    write_table(FACT, ROWS, expressions)
    return str(export_dir)


@contextmanager
def work_done(spark) -> Iterator[Counter]:
    """On exit, sum the block's shuffle rows (``shuffled``) and peak memory in bytes (``held``)."""
    scala_context = spark.sparkContext._jsc.sc()
    first_job_id = count_spark_jobs(spark)
    metrics = Counter()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, range(first_job_id, count_spark_jobs(spark)))
    # In a long session, Spark quickly evicts skipped stages from the status store.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), held=stage.peakExecutionMemory()
        )


def count_and_checksum(df) -> tuple[int, int]:
    return tuple(
        df.selectExpr("count(*)", "bit_xor(xxhash64(to_json(struct(*))))").first()
    )


def test_date_partitions_are_written_without_sorting(spark, history):
    with work_done(spark) as metrics:
        (detail_df,) = publish(Warehouse.trial(spark, history), DETAIL)
    assert detail_df.count() == (MEMBERS - 100) * DAYS
    assert metrics["held"] < 400 * ROWS


@pytest.mark.parametrize("table", [DETAIL, MASKED_DETAIL], ids=lambda table: table.name)
def test_large_dimensions_do_not_trigger_fact_shuffle(spark, settings, history, table):
    trial = Warehouse.trial(spark, history)
    expected = count_and_checksum(PUBLISHED_TABLES[table](Star.of(trial)))
    settings({BROADCAST_BYTES_SETTING: 2_000_000})
    with work_done(spark) as metrics:
        (published_df,) = publish(trial, table)
    assert count_and_checksum(published_df) == expected
    assert 0 < metrics["shuffled"] < ROWS
    assert not any(
        "draft" in folder.rpartition("/")[2] for folder in trial.unused_folders()
    )


def test_broadcast_split_is_skipped_when_too_many_splits_are_needed(
    spark, settings, tmp_path
):
    df = spark.range(20_000).selectExpr("id % 1000 AS key")
    lookup_df = spark.range(1000).toDF("key")
    settings({BROADCAST_BYTES_SETTING: 100})
    assert split_for_broadcast(df, Lookup(lookup_df, "key"), into=str(tmp_path)) == [
        (df, [lookup_df])
    ]


def test_publish_uses_zstd_unless_session_sets_codec(spark, settings, history):
    def publish_and_get_codecs() -> set[str]:
        publish(trial := Warehouse.trial(spark, history), SUMMARY)
        footers = map(pq.read_metadata, files_under(trial.location(SUMMARY)))
        return {footer.row_group(0).column(0).compression for footer in footers}

    original_conf = spark.conf.getAll
    assert publish_and_get_codecs() == {"ZSTD"}
    assert spark.conf.getAll == original_conf
    settings({"spark.sql.parquet.compression.codec": "gzip"})
    assert publish_and_get_codecs() == {"GZIP"}
