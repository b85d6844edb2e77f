"""Test debt collection and operations queries against hand-computed results on synthetic data."""

from datetime import datetime

import pytest

from duebook.model import CLIENT, COMPANY, FACT, LEDGER, STAGING
from duebook.queries import clients, collecting, quality
from tests.support import day, write_export, collect_sorted_rows, staging_row

COMPANIES = [{"empresa_key": 1, "empresa": "A"}, {"empresa_key": 2, "empresa": "B"}]
PEOPLE = [
    {
        CLIENT.key: key,
        "cedula": cedula,
        "nombre_cliente": f"name {key}",
        "telefono_1": f"55{key}",
    }
    for key, cedula in enumerate(["0912345678", "9999999999", ""])
]


def snapshot_row(
    day_number: int, contract: str, client_key: int, company: int = 1, **values
) -> dict:
    keys = {
        "empresa_key": company,
        CLIENT.key: client_key,
        "contrato_key": sum(map(ord, contract)),
    }
    row = {
        "fecha_carga": day(day_number),
        "numero_contrato": contract,
        "monto_por_cobrar": 100,
    }
    return row | keys | values


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, tables: dict):
        return query(
            spark, write_export(tmp_path, {COMPANY: COMPANIES, CLIENT: PEOPLE} | tables)
        )

    return run_query


def test_worklist_hides_placeholder_contacts_and_requires_positive_amounts(run):
    fact_rows = [
        snapshot_row(1, "known", 0, valor_en_mora=10),
        snapshot_row(1, "nines", 1, valor_en_mora=30),
        snapshot_row(1, "blank", 2, dias_impago=-1, valor_cuota=99),
        snapshot_row(1, "overpaid", 0, valor_en_mora=-5),
        snapshot_row(1, "free", 0, dias_impago=0, valor_cuota=0),
    ]
    worklist_df = run(collecting.collection_worklist, {FACT: fact_rows})
    columns = (
        "prioridad",
        "numero_contrato",
        "identificado",
        "nombre_cliente",
        "telefono",
    )
    assert collect_sorted_rows(worklist_df, *columns) == [
        (1, "nines", False, None, None),
        (2, "known", True, "name 0", "550"),
        (3, "blank", False, None, None),
    ]


def test_lock_mismatches_consider_all_contracts_per_device(run):
    def make_row(
        company, contract, imei, state, balance, overdue=0, days_overdue=None
    ) -> dict:
        amounts = {
            "monto_por_cobrar": balance,
            "valor_en_mora": overdue,
            "dias_impago": days_overdue,
        }
        return staging_row(
            1, company, contract, imei=imei, estado_dispositivo=state, **amounts
        )

    rows = [
        make_row("A", "settled", "11", "ACTIVO", 0),
        *[make_row("B", "late", "11", "ACTIVO", 80, 20, 40)] * 2,
        make_row("A", "punctual", "22", "BLOQUEADO", 50),
        make_row("A", "behind", "22", "BLOQUEADO", 50, 5, 9),
        *[make_row("A", "paid off", "33", "BLOQUEADO", 0)] * 2,
        make_row("A", "caught up", "44", "BLOQUEADO", 10),
        make_row("A", "let go", "55", "LIBERADO", 10),
        make_row("A", "no serial", "000000", "ACTIVO", 0),
    ]
    mismatches_df = run(collecting.device_lock_mismatches, {STAGING: rows})
    columns = "imei", "accion", "numero_contrato", "contratos", "total_por_cobrar"
    assert collect_sorted_rows(mismatches_df, *columns) == [
        ("11", "bloquear", "late", 2, 80),
        ("33", "liberar", "paid off", 1, 0),
        ("44", "desbloquear", "caught up", 1, 10),
        ("55", "revisar", "let go", 1, 10),
    ]


def test_shared_devices_counts_only_current_open_contracts(run):
    fact_rows = [
        snapshot_row(1, "gone", 0, imei="11"),
        snapshot_row(2, "first", 0, imei="11", valor_en_mora=7),
        snapshot_row(1, "second", 1, company=2, imei="11"),
        snapshot_row(2, "open", 0, imei="22"),
        snapshot_row(2, "settled", 0, imei="22", monto_por_cobrar=0),
        *(snapshot_row(2, contract, 0, imei="0000") for contract in ("x", "y")),
    ]
    assert collect_sorted_rows(run(collecting.shared_devices, {FACT: fact_rows})) == [
        ("11", 2, 2, 200, 1, 7)
    ]


def test_header_only_reload_triggers_volume_alert(run):
    def make_ledger_row(day_number: int, row_count: int, hour: int) -> dict:
        entry = {
            "id": hour,
            "filas": row_count,
            "procesado_at": datetime(2025, 5, 9, hour),
        }
        return entry | {"empresa": "A", "fecha_carga": day(day_number)}

    rows = [
        staging_row(n, "A", str(c), monto_por_cobrar=10)
        for n in (1, 2)
        for c in range(4)
    ]
    ledger = [
        make_ledger_row(*load, hour)
        for hour, load in enumerate([(3, 4), (3, 0), (4, 0), (4, 4)])
    ]
    alerts_df = run(quality.slice_volume_alert, {STAGING: rows, LEDGER: ledger})
    assert collect_sorted_rows(
        alerts_df, "fecha_carga", "contratos", "pct_contratos", "alerta"
    ) == [
        (day(1), 4, None, False),
        (day(2), 4, 0, False),
        (day(3), 0, -100, True),
    ]


def test_placeholder_clients_are_unscored_and_dropped_contracts_are_inactive(run):
    last_seen_days = {"current": 20, "missed three days": 17, "dropped": 16}
    fact_rows = [
        snapshot_row(day_number, contract, 0, valor_en_mora=int(contract == "dropped"))
        for contract, last_day in last_seen_days.items()
        for day_number in range(1, last_day + 1)
    ]
    fact_rows += [
        snapshot_row(9, "of a company that lags", 0, company=2),
        snapshot_row(20, "nines", 1),
    ]
    scores_df = run(clients.client_scoring, {FACT: fact_rows})
    columns = CLIENT.key, "contratos", "activos", "en_mora", "puntaje", "banda"
    identified_client, *placeholders = collect_sorted_rows(scores_df, *columns)
    assert identified_client[:4] == (0, 4, 3, 0) and 300 <= identified_client[4] <= 850
    assert placeholders == [(key, 0, 0, 0, None, "sin_identidad") for key in (1, 2)]


def test_counts_nulls_in_required_columns(run):
    ledger = [
        {"id": 1, "empresa": "A"},
        {"id": 2, "empresa": "A", "nombre_archivo": "a.csv"},
    ]
    failed_checks_df = run(quality.check_required_columns, {LEDGER: ledger}).where(
        "NOT cumple"
    )
    assert collect_sorted_rows(
        failed_checks_df, "tabla", "columna", "filas", "nulos"
    ) == [
        (LEDGER.name, "hash_archivo", 2, 2),
        (LEDGER.name, "nombre_archivo", 2, 1),
        (LEDGER.name, "procesado_at", 2, 2),
    ]
