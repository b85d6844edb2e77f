"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from duebook.model import NUMBER_TYPE, TOTAL_TYPE

# One less digit of precision than TOTAL_TYPE, so Spark can subtract without reducing the scale.
_OPERAND_TYPE = "decimal(37,8)"


def zero_if_null(amount: str) -> Column:
    """Return the amount column with nulls replaced by zero."""
    return coalesce(amount, lit(0).cast(NUMBER_TYPE))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or zero if none match."""
    value = col(amount) if isinstance(amount, str) else amount
    if where is not None:
        value = when(where, value)
    return coalesce(F.sum(value), lit(0).cast(TOTAL_TYPE))


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right``, preserving all eight decimal places."""
    return left.cast(_OPERAND_TYPE) - right.cast(_OPERAND_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double") * 100, denominator.cast("double"))
