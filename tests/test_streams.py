"""Tests for streaming job restarts and micro-batch replays. All input files are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duebook.model import CLIENT, COMPANY, FACT, RUN_LOG, STAGING
from duebook.sizing import SHUFFLE_PARTITIONS_SETTING
from duebook.sources.inbox import Inbox
from duebook.sources.warehouse import Warehouse
from duebook.streaming.backfill import backfill
from duebook.streaming.clients import upsert_clients
from duebook.streaming.contracts import CONTRACT_STATE, track_contracts
from duebook.streaming.loads import run_until_idle, build_load_writer
from duebook.streaming.sinks import checkpoint_path
from duebook.streaming.summary import RUNNING_SUMMARY, summarise
from tests.support import (
    arrow_table,
    day,
    files_under,
    create_df,
    collect_sorted_rows,
    staging_row,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that writes rows to the landing directory and runs a streaming job.

    The function resumes the job, processes all available input and returns the reopened warehouse.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, table, rows: list[dict]) -> Warehouse:
        if rows:
            file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(arrow_table(table, rows), landing_dir / file_name)
        stream_df = spark.readStream.schema(table.ddl).parquet(str(landing_dir))
        job(stream_df, warehouse).trigger(availableNow=True).start().awaitTermination()
        return Warehouse(spark, warehouse.root)

    return write_and_process


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the next job fail immediately after committing to its table."""
    original_install = Warehouse.install
    pending_errors = []

    def install_and_crash(self, *staged_writes):
        original_install(self, *staged_writes)
        if pending_errors:
            raise pending_errors.pop()

    monkeypatch.setattr(Warehouse, "install", install_and_crash)
    return lambda: pending_errors.append(OSError("crashed"))


def test_summary_is_idempotent_on_batch_replay(warehouse, feed, crash_once):
    feed(summarise, STAGING, [staging_row(9, "A", "1", monto_por_cobrar=5)])
    crash_once()
    with pytest.raises(StreamingQueryException):
        feed(
            summarise,
            STAGING,
            [staging_row(n, "A", "2", monto_por_cobrar=7) for n in (9, -400)],
        )
    summary_df = feed(summarise, STAGING, []).read(RUNNING_SUMMARY)
    totals = collect_sorted_rows(
        summary_df, "fecha_carga", "contratos", "total_por_cobrar"
    )
    assert totals == [(day(-400), 1, 7), (day(9), 2, 12)]


def test_backfill_runs_multiple_batches_in_isolated_session(spark, warehouse, settings):
    settings({SHUFFLE_PARTITIONS_SETTING: 500})
    staging_df = create_df(
        spark,
        STAGING,
        [staging_row(1, "A", str(contract_id)) for contract_id in range(40)],
    )
    backfilled_warehouse = backfill(staging_df, summarise, warehouse, batches=4)
    assert collect_sorted_rows(
        backfilled_warehouse.read(RUNNING_SUMMARY), "contratos"
    ) == [(40,)]
    checkpoint_dir = Path(
        checkpoint_path(backfilled_warehouse, RUNNING_SUMMARY.name).removeprefix(
            "file:"
        )
    )
    assert len(list(checkpoint_dir.glob("commits/[0-9]"))) == 4
    assert (
        len(list(checkpoint_dir.glob("state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "500"


def test_client_upsert_ignores_stale_rows_and_preserves_surrogate_keys(
    spark, warehouse, feed
):
    def upsert_and_collect(*rows: dict) -> list[tuple]:
        clients_df = feed(upsert_clients, STAGING, list(rows)).read(CLIENT)
        return collect_sorted_rows(clients_df, CLIENT.key, "cedula", "nombre_cliente")

    warehouse.replace(
        CLIENT, create_df(spark, CLIENT, [{CLIENT.key: 40, "cedula": "stored"}])
    )
    initial_rows = upsert_and_collect(
        staging_row(5, "A", "1", cedula="x", nombre_cliente="newer")
    )
    assert [row[1:] for row in initial_rows] == [
        ("stored", None),
        ("x", "newer"),
    ] and initial_rows[0][0] == 40
    stale_row = staging_row(4, "B", "0", cedula="x", nombre_cliente="older")
    *existing_rows, inserted_row = upsert_and_collect(
        stale_row, staging_row(1, "A", "2", cedula="a")
    )
    assert existing_rows == initial_rows and inserted_row[0] == initial_rows[-1][0] + 1


def test_single_client_batch_rewrites_only_one_bucket(warehouse, feed):
    feed(
        upsert_clients,
        STAGING,
        [staging_row(1, "A", "1", cedula=str(n)) for n in range(200)],
    )
    files_before = files_under(warehouse.location(CLIENT))
    updated_warehouse = feed(
        upsert_clients,
        STAGING,
        [staging_row(2, "A", "1", cedula="7", nombre_cliente="new")],
    )
    assert len({file.parent for file in files_before}) > 20
    assert (
        len(
            {
                file.parent
                for file in files_before ^ files_under(warehouse.location(CLIENT))
            }
        )
        == 1
    )
    names_by_id = dict(
        clients := collect_sorted_rows(
            updated_warehouse.read(CLIENT), "cedula", "nombre_cliente"
        )
    )
    assert (len(clients), names_by_id["7"], names_by_id["8"]) == (200, "new", None)


def test_contract_state_handles_replayed_batches_and_late_data(
    spark, warehouse, feed, crash_once
):
    def make_snapshot(day_number: int, overdue: int | None) -> dict:
        contract = {
            "empresa_key": 1,
            "numero_contrato": "1",
            "monto_por_cobrar": day_number,
        }
        return contract | {"fecha_carga": day(day_number), "valor_en_mora": overdue}

    warehouse.replace(
        COMPANY, create_df(spark, COMPANY, [{"empresa_key": 1, "empresa": "A"}])
    )
    crash_once()
    with pytest.raises(StreamingQueryException):
        feed(track_contracts, FACT, [make_snapshot(9, None), make_snapshot(5, 3)])
    state_df = feed(track_contracts, FACT, [make_snapshot(2, 1)]).read(CONTRACT_STATE)
    assert collect_sorted_rows(state_df) == [
        ("A", "1", day(9), 9, None, "PREVENTIVA", "SIN_DATO", 3, 2, day(2), day(5))
    ]


def test_load_stream_ingests_corrected_file_at_same_path(spark, warehouse, tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    pending_errors = [OSError("crashed")]

    def fail_once(_) -> None:
        if pending_errors:
            raise pending_errors.pop()

    inboxes = [Inbox("A", str(inbox_dir), "*.csv")]
    writer = build_load_writer(
        warehouse, inboxes, str(tmp_path / "processed"), on_report=fail_once
    )
    Path(inbox_dir, "01-05-2025.csv").write_text("numero_contrato\nfirst\n")
    Path(inbox_dir, "02-05-2025.csv").write_text("")
    with pytest.raises(StreamingQueryException):
        run_until_idle(writer)
    Path(inbox_dir, "01-05-2025.csv").write_text("numero_contrato\ncorrected\n")
    run_until_idle(writer)

    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(reopened_warehouse.read(FACT), "numero_contrato") == [
        ("corrected",)
    ]
    runs = collect_sorted_rows(reopened_warehouse.read(RUN_LOG), "run_id", "status")
    assert runs == [(1, "success"), (2, "failed"), (3, "failed"), (4, "success")]
