"""Business rules for classifying daily contract snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# Collection classes, from the least to the most urgent.
EXCLUDED, PREVENTIVE, ARREARS = CLASSES = ("EXCLUIDO", "PREVENTIVA", "MORA")

# Due statuses for null, negative, zero and positive days past due, respectively.
UNKNOWN = "SIN_DATO"
AHEAD = "ADELANTADO"
DUE_TODAY = "AL_DIA"
PAST_DUE = "EN_MORA"

# Inclusive upper bound of each aging band, in days past due.
AGING_BANDS = {"al_dia": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def collection_class(balance: Column, overdue_amount: Column) -> Column:
    """Classify a contract by its balance and overdue amount.

    Arrears require both a balance and an overdue amount; contracts with no balance are excluded.
    Null amounts are treated as zero, and negative amounts as outstanding.
    """
    has_balance = balance != 0
    return (
        when(has_balance & (overdue_amount != 0), ARREARS)
        .when(has_balance, PREVENTIVE)
        .otherwise(EXCLUDED)
    )


def due_status(days_past_due: Column) -> Column:
    """Classify the next instalment as past due, due today, not yet due or unknown."""
    return (
        when(days_past_due > 0, PAST_DUE)
        .when(days_past_due == 0, DUE_TODAY)
        .when(days_past_due < 0, AHEAD)
        .otherwise(UNKNOWN)
    )


def aging_band(days_past_due: Column) -> Column:
    """Assign an aging band using the bounds in ``AGING_BANDS``."""
    band = when(days_past_due.isNull(), "sin_dato")
    for name, max_days in AGING_BANDS.items():
        band = band.when(days_past_due <= max_days, name)
    return band.otherwise("mas_90")


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``clasificacion`` and ``estado_dias`` from balance, overdue amount and days past due."""
    return df.withColumns(
        {
            "clasificacion": collection_class(
                col("monto_por_cobrar"), col("valor_en_mora")
            ),
            "estado_dias": due_status(col("dias_impago")),
        }
    )


def in_collection_class(name: str) -> Column:
    """Check whether a labelled row is in the collection class ``name``."""
    return col("clasificacion") == name


def in_arrears() -> Column:
    """Check whether a labelled row has both a balance and an overdue amount."""
    return in_collection_class(ARREARS)


def is_active() -> Column:
    """Check whether a labelled row has an outstanding balance."""
    return ~in_collection_class(EXCLUDED)


def is_not_yet_due() -> Column:
    """Check whether a row's next instalment is not yet due."""
    return col("dias_impago") < 0
