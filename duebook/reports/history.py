"""Reports on contract changes across snapshots.

A contract is keyed by company and contract number. The fact table has at most one row per contract
per day, so each contract's window partition is bounded by the number of days, not portfolio size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    months_between,
    product,
    row_number,
    sequence,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    when,
)

from duebook.functions.labels import (
    ARREARS,
    CLASSES,
    EXCLUDED,
    PREVENTIVE,
    aging_band,
    in_arrears,
    is_active,
)
from duebook.functions.money import difference, zero_if_null, percent, total
from duebook.functions.ordering import nulls_last
from duebook.model import CONTRACT, CONTRACT_ID_COLUMNS, SLICE_COLUMNS
from duebook.operators.star import Star
from duebook.reports.portfolio import arrears_measures
from duebook.sizing import broadcast_if_small, cache_metadata


def contract_history_window() -> WindowSpec:
    """Return a window partitioned by contract and ordered by snapshot date, oldest first."""
    return Window.partitionBy(*CONTRACT_ID_COLUMNS).orderBy("fecha_carga")


def build_daily_history(star: Star) -> DataFrame:
    """Compare each contract snapshot with the previous one, regardless of date gaps."""
    balance = zero_if_null("monto_por_cobrar")
    overdue = zero_if_null("valor_en_mora")
    return star.rows().select(
        *SLICE_COLUMNS,
        "numero_contrato",
        "clasificacion",
        _lag("fecha_carga").alias("fecha_anterior"),
        _lag("clasificacion").alias("clasificacion_anterior"),
        difference(balance, _lag(balance)).alias("dif_por_cobrar"),
        difference(overdue, _lag(overdue)).alias("dif_mora"),
    )


def compute_class_transitions(star: Star) -> DataFrame:
    """Compute the contract count and balance for each class transition, per company and day."""
    return _aggregate_transitions(star).where(isnotnull("origen"))


def spells(star: Star) -> DataFrame:
    """Return each contract's spells (consecutive snapshots in arrears) with their exit class."""
    spell_cols = ("desde", "hasta", "episodio", "snapshots", "mora_maxima", "salida")
    return _build_arrears_spells(star).select(*CONTRACT_ID_COLUMNS, *spell_cols)


def compute_cure_curve(star: Star) -> DataFrame:
    """Compute exit counts and the survival rate by company and arrears spell duration.

    ``pct_sigue_en_mora`` is the Kaplan-Meier estimate, with open spells treated as right-censored.
    Spells already in progress at a contract's first snapshot are excluded because their duration
    is unknown.
    """
    exit_class = col("salida")
    observed_duration = col("snapshots") - exit_class.isNull().cast("int")
    by_duration = (
        _build_arrears_spells(star)
        .where("seen_opening")
        .groupBy("empresa", observed_duration.alias("snapshots"))
        .agg(
            count("*").alias("spells"),
            count_if(exit_class == PREVENTIVE).alias("curados"),
            count_if(exit_class == EXCLUDED).alias("saldados"),
        )
    )
    window = Window.partitionBy("empresa")
    exit_count = col("curados") + col("saldados")
    survival_rate = product(1 - exit_count / col("en_riesgo")).over(
        window.orderBy("snapshots")
    )
    return (
        by_duration.withColumn(
            "en_riesgo", F.sum("spells").over(window.orderBy(desc("snapshots")))
        )
        .where(exit_count > 0)
        .select("empresa", "snapshots", "en_riesgo", "curados", "saldados")
        .withColumn("pct_sigue_en_mora", survival_rate * 100)
    )


def build_state_history(staging_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each contract's group and device state.

    The contract dimension overwrites these attributes. Each version is valid from ``desde``
    (inclusive) to ``hasta`` (exclusive, null for the current version). Rows for the same contract
    within a slice are deduplicated by keeping the one that sorts first.
    """
    tracked_cols = CONTRACT.overwritten
    state = col("state")
    return (
        staging_df.where(isnotnull("numero_contrato"))
        .groupBy(*CONTRACT_ID_COLUMNS, "fecha_carga")
        .agg(F.min(struct(*nulls_last(tracked_cols))).alias("state"))
        .withColumn("changed", ~state.eqNullSafe(_lag(state)))
        .where("changed")
        .select(
            *CONTRACT_ID_COLUMNS,
            row_number().over(contract_history_window()).alias("version"),
            *(f"state.{name}" for name in tracked_cols),
            col("fecha_carga").alias("desde"),
            _lead("fecha_carga").alias("hasta"),
        )
    )


def compute_portfolio_movement(star: Star) -> DataFrame:
    """Split each company's daily balance change into entries, exits, increases and decreases.

    Rows are aggregated by their contract's previous snapshot date. Contracts present in the
    company's previous snapshot count as retained. Entries and exits are derived by subtracting the
    retained totals from each snapshot, which avoids a self-join.
    """
    balance = col("balance")
    prev_balance = col("earlier")
    df = star.rows().withColumn("balance", zero_if_null("monto_por_cobrar"))
    by_last_seen = (
        df.withColumns({"last_seen": _lag("fecha_carga"), "earlier": _lag("balance")})
        .groupBy("empresa", "fecha_carga", "last_seen")
        .agg(
            count("*").alias("contracts"),
            total(balance).alias("balance"),
            total(prev_balance).alias("earlier"),
            total(balance - prev_balance, balance > prev_balance).alias("rises"),
            total(prev_balance - balance, balance < prev_balance).alias("falls"),
        )
    )

    window = Window.partitionBy("empresa").orderBy(unix_date("fecha_carga"))
    prev_date = F.max("fecha_carga").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_retained = col("last_seen") == col("fecha_anterior")
    daily_totals = (
        by_last_seen.withColumn("fecha_anterior", prev_date)
        .groupBy("empresa", "fecha_carga", "fecha_anterior")
        .agg(
            F.sum("contracts").alias("contracts"),
            F.sum(when(is_retained, col("contracts")).otherwise(0)).alias("stayers"),
            total(balance, is_retained).alias("stayers_now"),
            total(prev_balance, is_retained).alias("stayers_before"),
            total("rises", is_retained).alias("aumentos"),
            total("falls", is_retained).alias("reducciones"),
            total(balance).alias("saldo_final"),
        )
    )
    opening_balance = lag("saldo_final").over(window)
    return daily_totals.select(
        "empresa",
        "fecha_carga",
        "fecha_anterior",
        (col("contracts") - col("stayers")).alias("altas"),
        (lag("contracts").over(window) - col("stayers")).alias("bajas"),
        opening_balance.alias("saldo_inicial"),
        difference(col("saldo_final"), col("stayers_now")).alias("monto_altas"),
        difference(opening_balance, col("stayers_before")).alias("monto_bajas"),
        "aumentos",
        "reducciones",
        "saldo_final",
    ).where(isnotnull("fecha_anterior"))


def compute_roll_rates(star: Star) -> DataFrame:
    """Compute aging band roll rates between each company's consecutive month-end snapshots."""
    month_ends = cache_metadata(_get_month_end_slices(star))
    next_date = lead("fecha_carga").over(
        Window.partitionBy("empresa_key").orderBy("fecha_carga")
    )
    band = when(is_active(), aging_band(col("dias_impago"))).otherwise("excluido")
    df = (
        star.in_slices(month_ends)
        .rows()
        .join(
            broadcast_if_small(month_ends.withColumn("next_closing", next_date)),
            month_ends.columns,
        )
        .withColumn("origen", band)
    )
    in_next_month_end = _lead("fecha_carga") == col("next_closing")
    next_band = when(in_next_month_end, _lead("origen")).otherwise("ausente")
    transitions = (
        df.withColumn("destino", next_band)
        .where(isnotnull("next_closing"))
        .groupBy("empresa", col("fecha_carga").alias("cierre"), "origen", "destino")
        .agg(count("*").alias("contratos"))
    )
    band_total = F.sum("contratos").over(
        Window.partitionBy("empresa", "cierre", "origen")
    )
    return transitions.withColumn("pct", percent(col("contratos"), band_total))


def compute_cohort_arrears(star: Star) -> DataFrame:
    """Compute month-end arrears by company and sale-month cohort."""
    cohorts = (
        star.in_slices(_get_month_end_slices(star))
        .rows({CONTRACT: ("fecha_venta",)})
        .groupBy(
            "empresa",
            col("fecha_carga").alias("cierre"),
            trunc("fecha_venta", "month").alias("cohorte"),
        )
        .agg(
            count("*").alias("contratos"),
            count_if(is_active()).alias("activos"),
            *arrears_measures(),
        )
    )
    return cohorts.select(
        "empresa",
        "cierre",
        "cohorte",
        months_between(trunc("cierre", "month"), "cohorte").cast("int").alias("meses"),
        "contratos",
        "activos",
        "en_mora",
        "total_mora",
        percent(col("en_mora"), col("activos")).alias("pct_mora"),
    )


def forecast_class_distribution(star: Star, steps: int = 30) -> DataFrame:
    """Forecast each company's contracts per class from its latest snapshot to ``steps`` ahead.

    Uses a Markov chain with transition probabilities estimated from the company's history.
    """
    from_class = col("origen")
    to_class = col("destino")

    def count_contracts(condition: Column) -> Column:
        return F.sum(when(condition, col("contratos")).otherwise(0)).cast("double")

    def estimate_probability(src: str, dst: str) -> Column:
        transition_count = count_contracts((from_class == src) & (to_class == dst))
        observed_rate = try_divide(transition_count, count_contracts(from_class == src))
        return coalesce(observed_rate, lit(float(src == dst)))

    def apply_transition(counts: Column, _: Column) -> Column:
        indices = range(len(CLASSES))
        return transform(
            "rates_into", lambda rates: sum(counts[i] * rates[i] for i in indices)
        )

    is_latest = col("fecha_carga") == F.max("fecha_carga").over(
        Window.partitionBy("empresa")
    )
    initial_counts = [
        count_contracts(col("is_last") & (to_class == name)) for name in CLASSES
    ]
    transition_matrix = [
        array(*(estimate_probability(src, dst) for src in CLASSES)) for dst in CLASSES
    ]
    chains = (
        _aggregate_transitions(star)
        .withColumn("is_last", is_latest)
        .groupBy("empresa")
        .agg(
            array(*initial_counts).alias("start"),
            array(*transition_matrix).alias("rates_into"),
        )
        .withColumn("paso", explode(sequence(lit(0), lit(steps))))
    )
    counts = aggregate(
        array_repeat(lit(0), col("paso")), col("start"), apply_transition
    )
    by_class = explode(map_from_arrays(lit(list(CLASSES)), counts))
    return chains.select(
        "empresa", "paso", by_class.alias("clasificacion", "contratos")
    )


def _lag(column: Column | str) -> Column:
    return lag(column).over(contract_history_window())


def _lead(column: Column | str) -> Column:
    return lead(column).over(contract_history_window())


def _build_arrears_spells(star: Star) -> DataFrame:
    df = star.rows().withColumns(
        {"before": _lag("clasificacion"), "after": _lead("clasificacion")}
    )
    is_start = ~col("before").eqNullSafe(ARREARS)
    spell_id = count_if(is_start).over(
        contract_history_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.where(in_arrears())
        .withColumn("episodio", spell_id.cast("int"))
        .groupBy(*CONTRACT_ID_COLUMNS, "episodio")
        .agg(
            F.min("fecha_carga").alias("desde"),
            F.max("fecha_carga").alias("hasta"),
            count("*").alias("snapshots"),
            F.max("valor_en_mora").alias("mora_maxima"),
            F.max(when(col("after") != ARREARS, col("after"))).alias("salida"),
            bool_and(isnotnull("before")).alias("seen_opening"),
        )
    )


def _get_month_end_slices(star: Star) -> DataFrame:
    return star.last_slices(trunc("fecha_carga", "month"))


def _aggregate_transitions(star: Star) -> DataFrame:
    """Aggregate contract counts and balances by company, day, previous class and current class.

    ``origen`` is null for a contract's first snapshot.
    """
    return (
        star.rows()
        .withColumn("origen", _lag("clasificacion"))
        .groupBy(
            "empresa", "fecha_carga", "origen", col("clasificacion").alias("destino")
        )
        .agg(
            count("*").alias("contratos"),
            total("monto_por_cobrar").alias("total_por_cobrar"),
        )
    )
