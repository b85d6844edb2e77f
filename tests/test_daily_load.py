"""Tests for the daily load using files on disk. All content, valid or malformed, is synthetic."""

from operator import itemgetter

import pytest
from pyspark import TaskContext

from duebook.model import (
    INBOX_FILES,
    DIMENSIONS,
    DISTRIBUTOR,
    FACT,
    LABEL_COLUMNS,
    LEDGER,
    INBOX_RECORDS,
    RUN_LOG,
    STAGING,
)
from duebook.plans.core_load import PendingStarLoad
from duebook.plans.daily_load import remove_ledger_entries, load_files
from duebook.plans.intake import stage_files
from duebook.plans.replay import deliver_and_load
from duebook.sources.deliveries import LOAD_ORDER
from duebook.sources.inbox import Inbox, list_inbox_files
from duebook.sources.warehouse import Warehouse
from tests.awkward import NON_REPORT_NAMES, generate_edge_case_tables, content
from tests.one_by_one import ReferenceWarehouse
from tests.support import (
    inject_failure,
    day,
    write_export,
    files_under,
    losing_shuffles,
    collect_sorted_rows,
)

HEADER = "N° CONTRATO;CÉDULA;DISTRIBUIDOR;MONTO POR COBRAR;VALOR EN MORA;DIAS IMPAGO\n"
VALID_CSV = f"{HEADER}K1;007;Norte;1.200,5;0;4\nK2;008;Norte;0;70;-2\nK3;007;Sur;90;15;0\n;009;;1;1;1\n"
DUPLICATE_CSV = f"{HEADER}K9;555;Este;1;0;0\nK9;555;Este;1;0;0\n"
UNPARSEABLE_CSV = f"{HEADER}K8;666;Oeste;1;0;0\nK7;666;Oeste;many;0;0\n"
BATCH = {
    "1 01-05-2025.csv": VALID_CSV,
    "2 01-05-2025.csv": DUPLICATE_CSV,
    "3 01-05-2025.csv": UNPARSEABLE_CSV,
}


class SimulatedCrash(BaseException):
    """Aborts a job without letting it log the failure."""


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Return a function that adds inbox files, loads all pending files and returns the outcomes."""
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()

    def write_and_load(files: dict[str, str]) -> list[str]:
        for name, text in files.items():
            (inbox_dir / name).write_text(text, encoding="utf-8")
        pending_files = list_inbox_files(
            [Inbox("E1", str(inbox_dir), "*.csv", ";")], today=day(9)
        )
        report_df = load_files(
            Warehouse(spark, warehouse.root), pending_files, str(tmp_path / "processed")
        )
        return [
            outcome
            for _, outcome in collect_sorted_rows(report_df, "orden", "resultado")
        ]

    return write_and_load


@pytest.fixture
def stored(spark, warehouse):
    """Return a function that collects the given columns from a table's current state."""
    return lambda table, *columns: collect_sorted_rows(
        Warehouse(spark, warehouse.root).read(table), *columns
    )


def load_and_compare(
    warehouse,
    reference: ReferenceWarehouse,
    files: list[dict],
    records: list[dict],
    export_dir,
) -> None:
    """Assert that a batch load and a sequential reference load give the same per-file outcomes."""
    get_metadata = itemgetter(
        "empresa", "nombre_archivo", "fecha_recibido", "delimitador"
    )
    expected = [
        reference.load(*get_metadata(file), content(file, records))
        for file in sorted(files, key=itemgetter(*LOAD_ORDER))
        if file["nombre_archivo"] not in NON_REPORT_NAMES
    ]
    report_df = deliver_and_load(
        warehouse,
        write_export(export_dir, {INBOX_FILES: files, INBOX_RECORDS: records}),
    )
    assert collect_sorted_rows(report_df, "orden", "resultado") == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("seed", [2, 3, 4])
def test_batch_load_matches_sequential_load(warehouse, tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    reference = ReferenceWarehouse()
    files = sorted(tables[INBOX_FILES], key=itemgetter(*LOAD_ORDER))
    load_and_compare(
        warehouse, reference, files[:8], tables[INBOX_RECORDS], tmp_path / "first"
    )
    load_and_compare(
        warehouse, reference, files[8:], tables[INBOX_RECORDS], tmp_path / "second"
    )
    reference.assert_equal(warehouse)


def test_task_retries_do_not_affect_results(warehouse, tmp_path, monkeypatch):
    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    (tmp_path / "died").touch()
                    raise OSError("executor lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls = type(warehouse.spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    tables = generate_edge_case_tables(seed=7)
    reference = ReferenceWarehouse()
    load_and_compare(
        warehouse,
        reference,
        tables[INBOX_FILES],
        tables[INBOX_RECORDS],
        tmp_path / "deliveries",
    )
    assert (tmp_path / "died").exists()
    reference.assert_equal(warehouse)


def test_lost_shuffle_output_is_recomputed(warehouse, tmp_path):
    tables = generate_edge_case_tables(seed=8)
    reference = ReferenceWarehouse()
    with losing_shuffles(warehouse.spark):
        load_and_compare(
            warehouse,
            reference,
            tables[INBOX_FILES],
            tables[INBOX_RECORDS],
            tmp_path / "sent",
        )
    reference.assert_equal(warehouse)


def test_invalid_files_fail_independently_and_stay_in_inbox(send, stored, tmp_path):
    assert send(BATCH) == ["success", "failed", "failed"]
    assert stored(FACT, "numero_contrato", "monto_por_cobrar", *LABEL_COLUMNS) == [
        ("K1", 1200.5, "PREVENTIVA", "EN_MORA"),
        ("K2", 0, "EXCLUIDO", "ADELANTADO"),
        ("K3", 90, "MORA", "AL_DIA"),
    ]
    assert stored(DISTRIBUTOR, "distribuidor") == [("Norte",), ("Sur",)]
    assert stored(STAGING, "numero_contrato") == [("K9",), ("K9",)]
    assert stored(LEDGER, "nombre_archivo", "filas") == [("1 01-05-2025.csv", 4)]
    assert [path.name for path in (tmp_path / "processed").rglob("*.csv")] == list(
        BATCH
    )[:1]
    assert (
        sorted(path.name for path in (tmp_path / "inbox").iterdir()) == list(BATCH)[1:]
    )

    file_sizes = [len(text.encode()) for text in BATCH.values()]
    assert stored(
        RUN_LOG, "run_id", "status", "rows_read", "rows_loaded", "bytes_file"
    ) == [
        (1, "success", 4, 4, file_sizes[0]),
        (2, "failed", None, None, file_sizes[1]),
        (3, "failed", None, None, file_sizes[2]),
    ]
    error_types = [
        message and message.partition(":")[0]
        for _, message in stored(RUN_LOG, "run_id", "error_msg")
    ]
    assert error_types == [None, "duplicate", "number"]
    assert all(
        start < end for start, end in stored(RUN_LOG, "started_at", "finished_at")
    )


def test_loaded_file_is_skipped_until_removed_from_ledger(
    spark, warehouse, send, stored
):
    assert send({"a.csv": VALID_CSV}) == ["success"]
    files_before = files_under(warehouse.root)
    tables_before = [stored(table) for table in (FACT, *DIMENSIONS)]
    assert send({"a.csv": VALID_CSV}) == ["omitido"]
    assert files_under(warehouse.root) == files_before

    assert remove_ledger_entries(Warehouse(spark, warehouse.root), "E1", "a.csv") == 1
    assert send({"b.csv": VALID_CSV}) == ["success", "success"]
    assert [stored(table) for table in (FACT, *DIMENSIONS)] == tables_before
    assert stored(LEDGER, "nombre_archivo", "fecha_carga") == [
        ("a.csv", day(9)),
        ("b.csv", day(9)),
    ]


def test_staging_only_load_reprocesses_duplicate_delivery(warehouse, tmp_path):
    for received_date, contract in [
        (day(2), "same"),
        (day(3), "other"),
        (day(4), "same"),
    ]:
        (tmp_path / str(received_date)).mkdir()
        (tmp_path / f"{received_date}/01-05-2025.csv").write_text(
            f"numero_contrato\n{contract}\n"
        )
    report_df = stage_files(
        warehouse, list_inbox_files([Inbox("E1", str(tmp_path), "*.csv")])
    )
    assert (
        collect_sorted_rows(report_df, "registros", "resultado") == [(1, "success")] * 3
    )
    assert collect_sorted_rows(warehouse.read(STAGING), "numero_contrato") == [
        ("same",)
    ]


def test_plain_parquet_reader_sees_overwritten_and_emptied_partitions(
    spark, warehouse, send, stored
):
    send({f"0{day_number}-05-2025.csv": VALID_CSV for day_number in (1, 2, 3)})
    corrections = {
        "01-05-2025.csv": HEADER,
        "02-05-2025.csv": f"{HEADER}K4;007;Sur;1;0;0\n",
    }
    assert send(corrections) == ["success", "success"]
    fact_rows = [(day(2), "K4"), (day(3), "K1"), (day(3), "K2"), (day(3), "K3")]
    for table, expected in {
        FACT: fact_rows,
        STAGING: [*fact_rows, (day(3), None)],
    }.items():
        parquet_df = spark.read.parquet(warehouse.location(table))
        assert sorted(parquet_df.columns) == sorted(table.columns)
        assert (
            collect_sorted_rows(parquet_df, "fecha_carga", "numero_contrato")
            == expected
        )
        assert stored(table, "fecha_carga", "numero_contrato") == expected


def test_fact_write_failure_leaves_dimensions_unchanged(send, stored, monkeypatch):
    send({"a.csv": VALID_CSV})
    tables_before = [stored(table) for table in (FACT, LEDGER, *DIMENSIONS)]
    inject_failure(monkeypatch, PendingStarLoad, "write_fact", 0, OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        send(
            {
                "b.csv": "numero_contrato;cedula;nombre_cliente;imei;vendedor\nK5;007;new;1;new\n"
            }
        )
    assert [stored(table) for table in (FACT, LEDGER, *DIMENSIONS)] == tables_before
    assert stored(RUN_LOG, "run_id", "status") == [(1, "success"), (2, "failed")]


@pytest.mark.parametrize("steps", [0, 1, 2])
def test_next_load_recovers_from_crash_at_any_step(
    spark, warehouse, send, stored, monkeypatch, steps
):
    inject_failure(monkeypatch, Warehouse, "install", steps, SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        send(BATCH)
    assert stored(FACT) == stored(LEDGER) == []
    assert stored(RUN_LOG, "status", "finished_at") == [("running", None)] * (
        3 if steps else 0
    )
    distributors_after_crash = stored(DISTRIBUTOR)

    assert send({}) == ["success", "failed", "failed"]
    assert set(distributors_after_crash) <= set(stored(DISTRIBUTOR))
    reference = ReferenceWarehouse()
    for name, text in BATCH.items():
        reference.load("E1", name, day(9), ";", text.encode())
    reference.assert_equal(Warehouse(spark, warehouse.root))


def test_unexpected_error_is_recorded_in_run_log(warehouse, send, stored, monkeypatch):
    inject_failure(monkeypatch, Warehouse, "install", 1, OSError("disk full " * 500))
    with pytest.raises(OSError, match="disk full"):
        send({"a.csv": VALID_CSV})
    ((status, message),) = stored(RUN_LOG, "status", "error_msg")
    assert (status, message[:18], len(message)) == (
        "failed",
        "OSError: disk full",
        2000,
    )
    assert not [folder for folder in warehouse.unused_folders() if "draft" in folder]
