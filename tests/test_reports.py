"""Report tests on histories small enough to verify by hand. All clients and phones are synthetic."""

from datetime import datetime, timedelta

import pytest

from duebook.model import CLIENT, COMPANY, FACT, LEDGER, RUN_LOG, STAGING
from duebook.operators.star import Star, open_star
from duebook.reports import clients, collecting, history, operations, reconciliation
from tests.support import day, write_export, create_df, collect_sorted_rows, staging_row

# (balance, overdue amount) for each daily state: p = preventive, m = in arrears, x = settled.
STATES = {"p": (100, 0), "m": (100, 10), "x": (0, 0)}


@pytest.fixture
def star_of(spark, tmp_path):
    """Return a factory that builds a star schema from one history string per contract.

    Each character represents one day: a ``STATES`` key, or a space for a missing snapshot.
    """

    def build_star(
        *contract_histories: str, client_rows: tuple[dict, ...] = ()
    ) -> Star:
        fact_rows = [
            {
                "fecha_carga": day(day_number),
                "empresa_key": 1,
                "cliente_key": contract_id,
                "contrato_key": contract_id,
                "numero_contrato": str(contract_id),
                "monto_por_cobrar": STATES[state][0],
                "valor_en_mora": STATES[state][1],
            }
            for contract_id, daily_states in enumerate(contract_histories)
            for day_number, state in enumerate(daily_states, start=1)
            if state in STATES
        ]
        tables = {
            FACT: fact_rows,
            COMPANY: [{"empresa_key": 1, "empresa": "A"}],
            CLIENT: client_rows,
        }
        return open_star(spark, write_export(tmp_path, tables))

    return build_star


def test_missing_snapshot_does_not_split_arrears_episode(star_of):
    episodes_df = history.spells(star_of("pm mpmm"))
    assert collect_sorted_rows(
        episodes_df, "episodio", "desde", "hasta", "snapshots", "salida"
    ) == [
        (1, day(2), day(4), 2, "PREVENTIVA"),
        (2, day(6), day(7), 2, None),
    ]


def test_cure_curve_right_censors_open_episodes(star_of):
    curve_df = history.compute_cure_curve(
        star_of("pmp", "pmmx", "pmm", "pmmm", "pm", "mp")
    )
    assert collect_sorted_rows(curve_df) == [
        ("A", 1, 4, 1, 0, 75.0),
        ("A", 2, 2, 0, 1, 37.5),
    ]


def test_contract_missing_from_snapshot_counts_as_exit_and_reentry(star_of):
    movement_df = history.compute_portfolio_movement(star_of("p p", "pxp"))
    columns = ("fecha_carga", "monto_altas", "monto_bajas", "aumentos", "reducciones")
    assert collect_sorted_rows(movement_df, *columns) == [
        (day(2), 0, 100, 0, 100),
        (day(3), 100, 0, 100, 0),
    ]


def test_forecast_treats_class_without_transitions_as_absorbing(star_of):
    forecast_df = history.forecast_class_distribution(
        star_of("pp", "pm"), steps=2
    ).where("clasificacion = 'MORA'")
    assert collect_sorted_rows(forecast_df, "paso", "contratos") == [
        (0, 1.0),
        (1, 1.5),
        (2, 1.75),
    ]


def test_clients_are_linked_transitively_by_phone_ignoring_placeholders(star_of):
    client_rows = (
        {"cliente_key": 0, "cedula": "c", "telefono_1": "1-1"},
        {"cliente_key": 1, "cedula": "b", "telefono_2": "11", "telefono_ref": "(22)"},
        {"cliente_key": 2, "cedula": "d", "telefono_final": "22", "telefono_1": "000"},
        {"cliente_key": 3, "cedula": "a", "telefono_1": "000", "telefono_2": "022"},
    )
    groups_df = clients.group_linked_clients(
        star_of("mm", "mp", "pm", "m", client_rows=client_rows)
    )
    assert collect_sorted_rows(groups_df) == [
        ("a", "a", 1, 0),
        *((client_id, "b", 3, 20) for client_id in "bcd"),
    ]


def test_truncated_and_misparsed_exports_trigger_alert(spark, star_of):
    balances_by_day = {4: [100, 90], 5: [100], 6: [10_000, 9_000]}
    rows = [
        staging_row(day_number, "A", str(contract_id), monto_por_cobrar=balance)
        for day_number, balances in balances_by_day.items()
        for contract_id, balance in enumerate(balances)
    ]
    input_dfs = create_df(spark, LEDGER, []), create_df(spark, STAGING, rows)
    changes_df = reconciliation.detect_volume_anomalies(
        *input_dfs, star_of("ppp", "ppp")
    )
    assert collect_sorted_rows(
        changes_df, "fecha_carga", "pct_contratos", "pct_por_cobrar", "alerta"
    ) == [
        (day(4), 0, -5, False),
        (day(5), -50, -50, True),
        (day(6), 0, 9400, True),
    ]


def test_devices_are_locked_only_after_grace_period(spark):
    cases = {
        ("ACTIVO", 100, 10, 3): None,
        ("ACTIVO", 100, 10, 4): "bloquear",
        ("BLOQUEADO", 100, 0, -5): "desbloquear",
        ("BLOQUEADO", 0, 0, None): "liberar",
        ("BLOQUEADO", None, 0, None): None,
        ("LIBERADO", 100, 0, None): "revisar",
    }
    columns = ("estado_dispositivo", "monto_por_cobrar", "valor_en_mora", "dias_impago")
    cases_by_imei = {str(imei): case for imei, case in enumerate(cases, start=1)}
    rows = [
        staging_row(1, "A", "1", imei=imei, **dict(zip(columns, case)))
        for imei, case in cases_by_imei.items()
    ]
    mismatches = collect_sorted_rows(
        collecting.find_lock_mismatches(create_df(spark, STAGING, rows)),
        "imei",
        "accion",
    )
    assert (
        dict.fromkeys(cases)
        | {cases_by_imei[imei]: action for imei, action in mismatches}
        == cases
    )


def test_run_duration_is_independent_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Madrid"})
    # The start time is logged in UTC; read as Madrid local time, it falls in the DST gap.
    started_at = datetime(2025, 3, 30, 2, 30)
    run = {
        "run_id": 1,
        "started_at": started_at,
        "finished_at": started_at + timedelta(seconds=3600.000001),
    }
    runs_df = operations.list_runs(create_df(spark, RUN_LOG, [run]))
    assert collect_sorted_rows(runs_df, "duracion_s") == [(3600.000001,)]
