"""Tests for error reporting in the dry run and the load, using synthetic malformed files."""

import pytest

from duebook.model import INBOX_FILES, INBOX_RECORDS, RUN_LOG
from duebook.plans.daily_load import load_files
from duebook.queries import inbox, loads
from duebook.sources.inbox import Inbox, list_inbox_files
from tests.support import day, write_export, collect_sorted_rows

HEADER = "numero_contrato;direccion_cliente;monto_por_cobrar"
VALID_RECORD = 'K0;"Calle\n0";5'
LONG_TEXT = "x" * 3000
# Each case is (header and records, error type, record position, column, invalid value).
MALFORMED_CASES = [
    (
        [HEADER, 'K1;"Calle 1;10', "K2;Calle 2;20", 'K3;Calle 3";30'],
        "record",
        1,
        "texto",
        1,
    ),
    ([HEADER, VALID_RECORD, "K1;a;1\nK2;b;2"], "record", 2, "texto", 2),
    ([HEADER, VALID_RECORD, "K1;a;1\r"], "record", 2, "texto", 2),
    ([HEADER, VALID_RECORD, 'K1;"a\nb"c;1', VALID_RECORD], "record", 2, "texto", 2),
    ([HEADER, "K1;too few", 'K2;"cut off'], "record", 1, "texto", 1),
    ([f"{HEADER}\r", "K1;a;1\r"], "header", None, "encabezado", 0),
    ([f"{HEADER}\nK1;a;1", VALID_RECORD], "header", None, "encabezado", 0),
    ([None, HEADER, VALID_RECORD], "header", None, "encabezado", 0),
    (
        [HEADER, VALID_RECORD, "K1;a;1e2147483647"],
        "number",
        2,
        "monto_por_cobrar",
        "1e2147483647",
    ),
    (
        ["valor_cuota;costo", "1;2", f"free; {LONG_TEXT}", "x;y"],
        "number",
        2,
        "costo",
        f" {LONG_TEXT}",
    ),
    (
        ["numero_contrato;fecha_venta", ";soon", "K1;later"],
        "sale_date",
        2,
        "fecha_venta",
        "later",
    ),
    (
        ["numero_contrato", "K1", "K3", "K2", "K2", '"K3"'],
        "duplicate",
        2,
        "numero_contrato",
        "K3",
    ),
]
EDGE_CASE_FILENAMES = [
    "RV_E1 02/05/2025.csv",
    f"RV_E1 {'ñ' * 200}.csv",
    "RV_E1 \0/../.csv",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    files = {
        f"RV_E1 {file_id}.csv": lines
        for file_id, (lines, *_) in enumerate(MALFORMED_CASES)
    }
    files |= dict.fromkeys(
        ["RV_E1 31-04-2025.csv", *EDGE_CASE_FILENAMES], [HEADER, VALID_RECORD, "K1;a;1"]
    )
    common_metadata = {"empresa": "E1", "fecha_recibido": day(9), "delimitador": ";"}
    deliveries, records = [], []
    for file_id, (name, (header, *raw_records)) in enumerate(files.items()):
        deliveries.append(
            {"archivo_id": file_id, "nombre_archivo": name, "encabezado": header}
        )
        for text in raw_records:
            records.append(
                {"registro_id": len(records), "archivo_id": file_id, "texto": text}
            )
    tables = {
        INBOX_FILES: [file | common_metadata for file in deliveries],
        INBOX_RECORDS: records,
    }
    return write_export(tmp_path_factory.mktemp("damaged"), tables)


def test_load_failures_match_dry_run_and_report_error_location(spark, folder):
    expected = [
        (file_id, *error_details, lines[value] if isinstance(value, int) else value)
        for file_id, (lines, *error_details, value) in enumerate(MALFORMED_CASES)
    ]
    expected.append(
        (len(MALFORMED_CASES), "date", None, "nombre_archivo", "RV_E1 31-04-2025.csv")
    )
    invalid_df = inbox.file_validation(spark, folder).dropna()
    assert collect_sorted_rows(invalid_df, "archivo_id", "fallo") == [
        row[:2] for row in expected
    ]

    failed_df = loads.failed_load_diagnosis(spark, folder)
    rows = collect_sorted_rows(
        failed_df, "archivo_id", "fallo", "posicion", "columna", "valor", "error_msg"
    )
    assert [row[:-1] for row in rows] == expected
    for _, *parts, message in rows:
        assert all(str(part)[:1900] in message for part in parts if part is not None)
    assert max(len(row[-1]) for row in rows) == 2000


def test_valid_files_load_with_edge_case_filenames(spark, folder):
    loaded_df = loads.daily_load(spark, folder).where("resultado = 'success'")
    expected = [(name, day(9), 2) for name in sorted(EDGE_CASE_FILENAMES)]
    assert (
        collect_sorted_rows(loaded_df, "nombre_archivo", "fecha_carga", "filas")
        == expected
    )


def test_missing_file_reports_access_error_not_header_error(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("numero_contrato\n1\n")
    (inbox_file,) = list_inbox_files([Inbox("E1", str(tmp_path), "*.csv")])
    load_files(warehouse, [inbox_file._replace(uri=str(tmp_path / "gone.csv"))])
    ((status, message),) = collect_sorted_rows(
        warehouse.read(RUN_LOG), "status", "error_msg"
    )
    assert status == "failed" and message.startswith("access: ")
