"""Tests for the CLI, using a deployment with synthetic input files."""

import json

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from duebook.cli import main
from duebook.model import CLIENT, FACT, LEDGER, STAGING
from duebook.operators.validation import ERROR_MESSAGES
from duebook.reports.detail import DETAIL
from duebook.reports.portfolio import SUMMARY
from duebook.sources.warehouse import Warehouse
from tests.support import day, write_export, collect_sorted_rows, staging_row

SETTINGS = """
warehouse = {warehouse}
processed = {processed}

[inboxes.E1]
folder = {first}
pattern = "RV_E1 *.csv"
delimiter = ";"
encoding = "cp1252"

[inboxes.E2]
folder = {second}
pattern = "*.csv"
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Set up a test deployment and provide a runner that returns the exit code and stdout lines."""
    names = ("warehouse", "processed", "first", "second")
    config_path = tmp_path / "duebook.toml"
    config_path.write_text(
        SETTINGS.format(**{n: json.dumps(str(tmp_path / n)) for n in names})
    )
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
    report = "Nº CONTRATO;CÉDULA;MONTO POR COBRAR\r\n1;Ñ;2,5\r\n"
    (tmp_path / "first/RV_E1 30-04-2025.csv").write_bytes(report.encode("cp1252"))
    (tmp_path / "second/undated.csv").write_text("numero_contrato,cedula\n2,B\n")

    def run_command(name: str, *options: str) -> tuple[int, list[str]]:
        return (
            main([name, str(config_path), *options]),
            capsys.readouterr().out.splitlines(),
        )

    return run_command


def parse_outcomes(lines: list[str]) -> list[str]:
    return [line.split("\t")[-1] for line in lines]


def test_warehouse_lifecycle(spark, run, tmp_path):
    def read_rows(table, *columns: str, folder: str = "warehouse") -> list[tuple]:
        return collect_sorted_rows(
            Warehouse(spark, str(tmp_path / folder)).read(table), *columns
        )

    load_output = ["E1\tRV_E1 30-04-2025.csv\tsuccess", "E2\tundated.csv\tsuccess"]
    assert run("init") == (0, [])
    assert run("load", "--today", "2025-05-03") == (0, load_output)
    assert run("load") == (0, [])
    assert read_rows(CLIENT, "cedula") == [("B",), ("Ñ",)]

    slice_options = ("--company", "E2", "--day", "2025-05-03")
    assert run("load-staged", *slice_options) == (0, ["E2\t2025-05-03\t1 rows\tloaded"])
    assert run("publish") == (0, [])
    assert read_rows(SUMMARY, "fecha_carga", "total_por_cobrar") == [
        (day(0), 2.5),
        (day(3), None),
    ]

    assert run("reload", "--into", str(tmp_path / "again")) == (0, load_output)
    assert read_rows(FACT, "fecha_carga", folder="again") == [(day(0),), (day(3),)]

    archive_output = [
        "staging_reporte: 1 rows archived",
        "fact_snapshot: 1 rows archived",
    ]
    assert run("archive", "--into", str(tmp_path / "archive")) == (0, archive_output)
    assert len(list((tmp_path / "warehouse" / LEDGER.name).glob("part-*"))) == 1
    assert run("forget", "E2", "undated.csv") == (0, ["1 ledger entries removed"])
    assert any("_retired" in folder for folder in run("unused")[1])


def test_rejected_file_or_slice_returns_exit_code_one(run, tmp_path):
    (tmp_path / "second/undated.csv").write_text("numero_contrato\n2\n2\n")
    run("init")
    exit_code, lines = run("load")
    reason = f"duplicate: {ERROR_MESSAGES['duplicate']}; record 1; column numero_contrato; value: 2"
    assert (exit_code, parse_outcomes(lines)) == (1, ["success", f"failed ({reason})"])
    assert run("watch", "--once") == (1, lines[1:])
    exit_code, lines = run("rebuild")
    assert (exit_code, parse_outcomes(lines)) == (1, ["loaded", "refused (duplicate)"])


def test_external_reader_sees_current_rows_after_each_load(run, tmp_path):
    def read_published(table, columns: str) -> list[tuple]:
        file_glob = f"{tmp_path}/warehouse/{table.name}/**/*.parquet"
        return duckdb.sql(
            f"SELECT {columns} FROM '{file_glob}' WHERE empresa = 'E2'"
        ).fetchall()

    run("init")
    (tmp_path / "second/empty.csv").write_text("")
    for balance in (100, 90):
        report = f"numero_contrato,monto_por_cobrar\n2,{balance}"
        (tmp_path / "second/undated.csv").write_text(report)
        assert run("load", "--publish", "--today", "2025-05-03")[0] == 1
        assert read_published(SUMMARY, "contratos, total_por_cobrar") == [(1, balance)]
        assert read_published(DETAIL, "fecha_carga, monto_por_cobrar") == [
            (day(3), balance)
        ]


def test_running_stream_publishes_after_each_batch(run, tmp_path, monkeypatch):
    summary_glob = f"{tmp_path}/warehouse/{SUMMARY.name}/**/*.parquet"
    rows = []

    def read_summary_and_stop(stream: StreamingQuery) -> None:
        try:
            stream.processAllAvailable()
            rows.extend(
                duckdb.sql(
                    f"SELECT empresa, contratos FROM '{summary_glob}'"
                ).fetchall()
            )
        finally:
            stream.stop()
        raise KeyboardInterrupt

    monkeypatch.setattr(StreamingQuery, "awaitTermination", read_summary_and_stop)
    run("init")
    with pytest.raises(KeyboardInterrupt):
        run("watch", "--publish", "--every", "1 second")
    assert sorted(rows) == [("E1", 1), ("E2", 1)]


def test_dry_run_reports_invalid_records(run, tmp_path):
    assert run("check") == (
        0,
        ["E1\tRV_E1 30-04-2025.csv\tsound", "E2\tundated.csv\tsound"],
    )
    (tmp_path / "second/undated.csv").write_text(
        'numero_contrato,costo\n"a\nb",1\n2,free\n3\n'
    )
    exit_code, lines = run("check", "--output", str(tmp_path / "faults"))
    assert (exit_code, parse_outcomes(lines)) == (
        1,
        ["sound", f"record: {ERROR_MESSAGES['record']}"],
    )
    errors = collect_sorted_rows(
        pq.read_table(tmp_path / "faults"), "posicion", "columna", "valor"
    )
    assert errors == [(2, "costo", "free"), (3, "texto", "3")]


def test_load_requires_initialized_warehouse(run):
    with pytest.raises(SystemExit, match="duebook init"):
        run("load")


def test_reports_unknown_config_key(run, tmp_path, capsys):
    with (tmp_path / "duebook.toml").open("a") as config_file:
        config_file.write('delimeter = ";"\n')
    with pytest.raises(SystemExit):
        run("load")
    assert "delimeter" in capsys.readouterr().err


def test_query_prints_or_writes_results(spark, awkward_dir, tmp_path, capsys):
    assert main(["query", "latest_runs", awkward_dir]) == 0
    assert "duracion_s" in capsys.readouterr().out
    assert (
        main(["query", "latest_runs", awkward_dir, "--output", str(tmp_path / "runs")])
        == 0
    )
    assert pq.read_table(tmp_path / "runs").num_rows == 10


def test_query_filters_by_day_or_contract(spark, awkward_dir, tmp_path):
    def run_query(*args: str):
        assert main(["query", *args, "--output", str(tmp_path / args[0])]) == 0
        return pq.read_table(tmp_path / args[0])

    rows = [
        staging_row(1, "A", "7"),
        staging_row(1, "B", "7"),
        staging_row(1, "A", "8", valor_en_mora=9),
    ]
    folder = write_export(tmp_path / "tables", {STAGING: rows})
    contract = run_query("contract_lookup", folder, "--company", "B", "--contract", "7")
    assert collect_sorted_rows(contract, "empresa", "numero_contrato") == [("B", "7")]
    daily_detail = run_query("detail_for_day", awkward_dir, "--day", "2025-05-02")
    assert set(collect_sorted_rows(daily_detail, "fecha_carga")) == {(day(2),)}
    with pytest.raises(SystemExit, match="does not take --day"):
        main(["query", "latest_runs", awkward_dir, "--day", "2025-05-02"])
