"""Risk models trained on the snapshot history.

Both use point-in-time training data: features are computed as of a date, and labels come from later
dates. Only the static attributes of the contract dimension are used, since the others reflect the
current state and would cause target leakage.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    try_divide,
    unix_date,
    when,
)

from duebook.functions.labels import in_arrears, is_active
from duebook.functions.parsing import is_valid_identity_number
from duebook.model import CLIENT, COMPANY, CONTRACT, CONTRACT_ID_COLUMNS
from duebook.operators.logistic import fit_logistic_regression, sigmoid, min_max_scale
from duebook.operators.lookup import Lookup, attach
from duebook.operators.star import ROW_ID_COLUMNS, Star
from duebook.sizing import cache_metadata
from duebook.sources.scratch import materialize

# Scorecard scaling: 600 points at 10:1 odds against arrears, and 50 points to double the odds.
SCORE_RANGE = (300, 850)
BASE_SCORE = 600
BASE_ODDS = 10
POINTS_TO_DOUBLE = 50
# Minimum score for each band; anything lower is band E.
SCORE_BANDS = {"A": 650, "B": 590, "C": 530, "D": 430}
# A contract that its company has not reported for longer than this no longer counts as open.
MISSED_PAYMENT_DAYS = 3


def predict_arrears_risk(
    star: Star, horizon_days: int = 7, backtest: bool = True
) -> DataFrame:
    """Predict the probability that a preventive contract is in arrears ``horizon_days`` later.

    With ``backtest``, contracts are scored as of one horizon before the latest load date, the model
    is trained only on data up to that point, and ``en_mora`` holds the actual outcome. Otherwise
    they are scored as of the latest load date, and ``en_mora`` is null.
    """
    last_load_date = star.rows().agg(F.max("fecha_carga")).first()[0] or date.max
    horizon = timedelta(horizon_days)
    scoring_date = last_load_date - horizon if backtest else last_load_date

    features = _build_contract_features(horizon_days)
    examples = materialize(
        _build_contract_examples(star, horizon_days)
        .where(col("active") & ~col("behind") & (col("fecha_carga") <= scoring_date))
        .withColumns(features)
        .select(*CONTRACT_ID_COLUMNS, "fecha_carga", "en_mora", *features)
    )

    labelled = examples.where(isnotnull("en_mora"))
    training_set = labelled.where(col("fecha_carga") <= scoring_date - horizon)
    probability = sigmoid(
        fit_logistic_regression(training_set, list(features), "en_mora")
    )
    return (
        (labelled if backtest else examples)
        .where(col("fecha_carga") == scoring_date)
        .select(*CONTRACT_ID_COLUMNS, probability.alias("probabilidad"), "en_mora")
    )


def score_clients(star: Star, horizon_days: int = 14) -> DataFrame:
    """Compute a credit score and band for every client, with the underlying payment history.

    ``probabilidad`` is the probability of being in arrears in the second half of the next horizon.
    The model is trained on the clients who had a balance one horizon ago. Clients without any
    snapshot get a null score and the band ``sin_historial``.

    Placeholder identity numbers are shared by many people, so they are excluded from training and
    scoring. Contracts not reported for more than ``MISSED_PAYMENT_DAYS`` days count towards the
    history, but not as open.
    """
    last_load_date = star.last_day() or date.max
    cutoff_date = last_load_date - timedelta(horizon_days)
    outcomes = (
        star.fact.where(col("fecha_carga") > cutoff_date + timedelta(horizon_days // 2))
        .groupBy(CLIENT.key)
        .agg(bool_or(in_arrears()).alias("fell_behind"))
    )
    features = _client_features()
    examples = (
        _client_payment_history(star, cutoff_date)
        .where("activos > 0")
        .join(outcomes, CLIENT.key)
    )
    examples = materialize(
        examples.withColumns(features).select("fell_behind", *features)
    )
    predicted_log_odds = fit_logistic_regression(
        examples, list(features), "fell_behind"
    )

    log_odds = col("log_odds")
    score_columns = {
        "puntaje": _log_odds_to_score(log_odds),
        "banda": _score_to_band(_log_odds_to_score(log_odds)),
        "probabilidad": sigmoid(log_odds),
    }
    count_columns = [
        "empresas",
        "contratos",
        "activos",
        "en_mora",
        "snapshots",
        "snapshots_mora",
    ]
    return (
        star.tables.read(CLIENT)
        .join(_client_payment_history(star, last_load_date), CLIENT.key, "left")
        .withColumns(features)
        .withColumn("log_odds", when(isnotnull("contratos"), predicted_log_odds))
        .withColumns(score_columns)
        .select(CLIENT.key, "cedula", *score_columns, *count_columns, "max_dias_impago")
        .fillna(0, count_columns)
    )


def _log_odds_to_score(log_odds: Column) -> Column:
    points = BASE_SCORE + POINTS_TO_DOUBLE * (
        -log_odds - math.log(BASE_ODDS)
    ) / math.log(2)
    min_score, max_score = SCORE_RANGE
    clamped_score = (
        when(points < min_score, min_score)
        .when(points > max_score, max_score)
        .otherwise(points)
    )
    return F.round(clamped_score).cast("int")


def _score_to_band(score: Column) -> Column:
    band = when(~is_valid_identity_number(col("cedula")), "sin_identidad")
    band = band.when(score.isNull(), "sin_historial")
    for name, min_score in SCORE_BANDS.items():
        band = band.when(score >= min_score, name)
    return band.otherwise("E")


def _build_static_contract_lookup(star: Star) -> Lookup:
    static_columns = [
        name for name in CONTRACT.attributes if name not in CONTRACT.overwritten
    ]
    return Lookup(
        star.tables.read(CONTRACT).select(CONTRACT.key, *static_columns), CONTRACT.key
    )


def _down_payment_ratio() -> Column:
    return try_divide(col("entrada").cast("double"), col("costo").cast("double"))


def _build_contract_examples(star: Star, horizon_days: int) -> DataFrame:
    """Return each snapshot with its contract's history to date and the ``en_mora`` label one horizon later."""
    snapshots = attach(
        star.rows(), _build_static_contract_lookup(star), spread_by=ROW_ID_COLUMNS
    ).select(
        *CONTRACT_ID_COLUMNS,
        unix_date("fecha_carga").alias("day"),
        is_active().alias("active"),
        in_arrears().alias("behind"),
        col("monto_por_cobrar").cast("double").alias("balance"),
        col("dias_impago").cast("double").alias("dias_impago"),
        _down_payment_ratio().alias("down_share"),
        datediff("fecha_carga", "fecha_venta").alias("days_since_sale"),
    )
    contract_window = Window.partitionBy(*CONTRACT_ID_COLUMNS).orderBy("day")
    cumulative_window = contract_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_overdue = col("behind")
    outcome = bool_or(is_overdue).over(
        contract_window.rangeBetween(horizon_days, horizon_days)
    )
    was_not_overdue = ~lag(is_overdue, default=False).over(contract_window)
    balance_decreased = col("balance") < lag("balance").over(contract_window)
    events = {
        "days_active": col("active"),
        "days_behind": is_overdue,
        "payments_missed": was_not_overdue & is_overdue,
        "payments_on_time": was_not_overdue & ~is_overdue & balance_decreased,
    }
    return (
        snapshots.withColumns({"en_mora": outcome, **events})
        .withColumns({name: count_if(name).over(cumulative_window) for name in events})
        .withColumn("fecha_carga", date_from_unix_date("day"))
    )


def _build_contract_features(horizon_days: int) -> dict[str, Column]:
    projected_days_past_due = col("dias_impago") + horizon_days
    missed_payments = col("payments_missed")
    return {
        "falls_due": min_max_scale(projected_days_past_due, 0, 1),
        "time_to_catch_up": min_max_scale(projected_days_past_due, 0, horizon_days),
        "due_day_unknown": isnull("dias_impago").cast("double"),
        # Additive smoothing shrinks the rates of short histories towards a typical value.
        "share_behind": (col("days_behind") + 1) / (col("days_active") + 5),
        "share_missed": (missed_payments + 0.5)
        / (missed_payments + col("payments_on_time") + 1.5),
        "down_payment": min_max_scale(col("down_share"), 0, 0.5, missing=0.4),
        "age": min_max_scale(col("days_since_sale"), 0, 730, missing=0.2),
    }


def _client_payment_history(star: Star, as_of: date) -> DataFrame:
    """Aggregate each client's payment history across all contracts, from snapshots up to ``as_of``."""
    load_date = col("fecha_carga")
    contracts = (
        star.fact.where((load_date <= as_of) & isnotnull(CLIENT.key))
        .groupBy(CLIENT.key, "empresa_key", CONTRACT.key)
        .agg(
            count("*").alias("snapshots"),
            count_if(is_active()).alias("snapshots_active"),
            count_if(in_arrears()).alias("snapshots_mora"),
            F.max("dias_impago").alias("max_dias_impago"),
            F.max(load_date).alias("last_seen"),
            max_by(is_active(), load_date).alias("active"),
            max_by(in_arrears(), load_date).alias("behind"),
            F.max(_down_payment_ratio()).alias("down_share"),
        )
    )
    sum_columns = ("snapshots", "snapshots_active", "snapshots_mora")
    latest_slice_lookup = Lookup(
        cache_metadata(star.where(load_date <= as_of).last_slices()), COMPANY.key
    )
    is_current = datediff(load_date, "last_seen") <= MISSED_PAYMENT_DAYS
    placeholders = (
        star.tables.read(CLIENT)
        .where(~is_valid_identity_number(col("cedula")))
        .select(CLIENT.key)
    )
    return (
        attach(
            contracts,
            _build_static_contract_lookup(star),
            latest_slice_lookup,
            spread_by=(CONTRACT.key,),
        )
        .groupBy(CLIENT.key)
        .agg(
            count_distinct("empresa_key").alias("empresas"),
            count("*").alias("contratos"),
            count_if(is_current & col("active")).alias("activos"),
            count_if(is_current & col("behind")).alias("en_mora"),
            count_if(col("contrato_refinanciado") == "SI").alias("refinanced"),
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("max_dias_impago").alias("max_dias_impago"),
            avg("down_share").alias("down_share"),
            datediff(lit(as_of), F.min("fecha_venta")).alias("days_as_client"),
        )
        .join(placeholders, CLIENT.key, "left_anti")
    )


def _client_features() -> dict[str, Column]:
    return {
        "behind_now": min_max_scale(col("en_mora"), 0, 1),
        "share_behind": col("snapshots_mora") / (col("snapshots_active") + 5),
        "worst_delay": min_max_scale(col("max_dias_impago"), 0, 60),
        "open_contracts": min_max_scale(col("activos"), 1, 4),
        "share_settled": 1 - col("activos") / col("contratos"),
        "was_refinanced": min_max_scale(col("refinanced"), 0, 1),
        "down_payment": min_max_scale(col("down_share"), 0, 0.5, missing=0.4),
        "tenure": min_max_scale(col("days_as_client"), 0, 730, missing=0.2),
    }
