"""Tests for approximate results: sketches against exact values, and models on holdout days."""

import math
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import bool_or, col, lit, when

from duebook.functions.labels import in_arrears, with_labels
from duebook.model import CLIENT, COMPANY, FACT
from duebook.operators.logistic import fit_logistic_regression, sigmoid
from duebook.operators.star import open_star
from duebook.queries import clients, dashboards, dashboards_sql, history, history_sql
from duebook.reports import risk
from duebook.sizing import create_local_df
from tests.support import (
    area_under_roc,
    day,
    write_export,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["awkward", "sf0.01", "sf0.1"])
def folder(request, awkward_dir, data_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    approx_rows = collect_sorted_rows(dashboards.approx_distinct_clients(spark, folder))
    exact_rows = collect_sorted_rows(
        run_sql(folder, dashboards_sql.EXACT_DISTINCT_CLIENTS)
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    approx_rows = collect_sorted_rows(
        dashboards.approx_arrears_quantiles(spark, folder)
    )
    exact_rows = collect_sorted_rows(
        run_sql(folder, dashboards_sql.SORTED_ARREARS_VALUES)
    )
    for approx_row, (*group_key, values) in zip(approx_rows, exact_rows, strict=True):
        size = len(values)
        assert approx_row[:5] == (*group_key, size, values[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), approx_row[5:], strict=True):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            assert value in values[min_rank - 1 : math.ceil((quantile + 0.01) * size)]


def test_logistic_regression_recovers_true_probabilities(spark):
    examples = [
        (float(x), n < positives)
        for x, positives in [(0, 100), (1, 700)]
        for n in range(1000)
    ]
    train_df = create_local_df(spark, examples, "x double, hit boolean").withColumn(
        "same", lit(1.0)
    )
    probability = sigmoid(
        fit_logistic_regression(train_df, ["x", "same"], "hit")
    ).alias("chance")
    probabilities = [
        value
        for _, value in collect_sorted_rows(
            train_df.select("x", probability).distinct()
        )
    ]
    assert probabilities == pytest.approx([0.1, 0.7], abs=0.01)


def test_every_preventive_contract_has_probability_and_outcome(spark, folder):
    predictions = history.arrears_prediction(spark, folder).toArrow()
    columns = ("empresa", "numero_contrato", "en_mora")
    outcomes = run_sql(folder, history_sql.WEEK_OUTCOMES)
    assert (
        collect_sorted_rows(predictions, *columns)
        == collect_sorted_rows(outcomes, *columns)
        != []
    )
    assert all(
        0 <= value <= 1 for (value,) in collect_sorted_rows(predictions, "probabilidad")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_prediction_auc_exceeds_days_past_due_baseline(spark, data_dir, scale):
    predictions_df = history.arrears_prediction(spark, str(data_dir / scale))
    outcomes = collect_sorted_rows(
        run_sql(data_dir / scale, history_sql.WEEK_OUTCOMES), "dias_impago", "en_mora"
    )
    baseline_auc = area_under_roc(
        [(-math.inf if days is None else days, label) for days, label in outcomes]
    )
    assert area_under_roc(
        collect_sorted_rows(predictions_df, "probabilidad", "en_mora")
    ) > max(baseline_auc, 0.65)


def test_holdout_week_does_not_leak_into_predictions(spark, data_dir):
    star = open_star(spark, str(data_dir / "sf0.01"))
    is_holdout = col("fecha_carga") > star.last_day() - timedelta(7)
    measures = ("monto_por_cobrar", "valor_en_mora", "dias_impago", "entrada")
    perturbed_df = star.fact.withColumns(
        {name: when(is_holdout, 5).otherwise(col(name)) for name in measures}
    )
    original_predictions, perturbed_predictions = (
        collect_sorted_rows(
            risk.predict_arrears_risk(variant),
            "empresa",
            "numero_contrato",
            "probabilidad",
        )
        for variant in (star, star.with_fact(with_labels(perturbed_df)))
    )
    assert original_predictions == perturbed_predictions


def test_live_prediction_covers_preventive_contracts_in_latest_snapshot(
    spark, awkward_dir
):
    star = open_star(spark, awkward_dir)
    preventive_df = star.rows().where(
        f"fecha_carga = '{star.last_day()}' AND clasificacion = 'PREVENTIVA'"
    )
    predictions = collect_sorted_rows(
        risk.predict_arrears_risk(star, backtest=False),
        "empresa",
        "numero_contrato",
        "en_mora",
    )
    assert predictions == [
        (*contract, None)
        for contract in collect_sorted_rows(preventive_df, "empresa", "numero_contrato")
    ]


def test_scores_predict_arrears_in_holdout_period(spark, data_dir):
    star = open_star(spark, str(data_dir / "sf0.1"))
    is_training = col("fecha_carga") <= star.last_day() - timedelta(14)
    holdout_df = star.fact.where(col("fecha_carga") > star.last_day() - timedelta(7))
    outcomes_df = holdout_df.groupBy(CLIENT.key).agg(
        (~bool_or(in_arrears())).alias("pays")
    )
    active_clients_df = risk.score_clients(star.where(is_training)).where("activos > 0")
    scored_df = active_clients_df.join(outcomes_df, CLIENT.key)
    assert area_under_roc(collect_sorted_rows(scored_df, "puntaje", "pays")) > 0.8
    assert (
        area_under_roc(
            collect_sorted_rows(scored_df.where("en_mora = 0"), "puntaje", "pays")
        )
        > 0.65
    )


def test_scores_rank_clients_by_payment_history(spark, tmp_path):
    rng = Random(0)
    arrears_rates = {"always late": 1.0, "often late": 0.15, "punctual": 0.0}
    client_rows = [
        {CLIENT.key: key, "cedula": f"{key} {list(arrears_rates)[key % 3]}"}
        for key in range(61)
    ]
    fact_rows = [
        {
            **dict.fromkeys((CLIENT.key, "contrato_key"), key),
            "fecha_carga": day(day_number),
            "empresa_key": 1,
            "numero_contrato": str(key),
            "monto_por_cobrar": 100,
            "valor_en_mora": int(rng.random() < list(arrears_rates.values())[key % 3]),
        }
        for key in range(60)
        for day_number in range(40)
    ]
    tables = {
        CLIENT: client_rows,
        COMPANY: [{"empresa_key": 1, "empresa": "A"}],
        FACT: fact_rows,
    }
    scores_df = clients.client_scoring(spark, write_export(tmp_path, tables))
    *existing_clients, new_client = collect_sorted_rows(
        scores_df, CLIENT.key, "puntaje", "banda"
    )
    always_late, often_late, on_time = (
        [score for _, score, _ in existing_clients[start::3]] for start in range(3)
    )
    assert max(always_late) <= min(often_late) and max(often_late) < min(on_time)
    assert new_client == (60, None, "sin_historial")


def test_scoring_returns_one_row_per_client_on_edge_case_data(spark, awkward_dir):
    scores = collect_sorted_rows(
        clients.client_scoring(spark, awkward_dir), "cedula", "puntaje", "snapshots"
    )
    all_clients = collect_sorted_rows(
        run_sql(awkward_dir, "SELECT cedula FROM dim_cliente")
    )
    assert [row[:1] for row in scores] == all_clients
    assert all(300 <= score <= 850 for _, score, snapshots in scores if snapshots)
