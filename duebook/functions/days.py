"""Filter predicates for dates and date-keyed slices."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit


def date_filter(days: Iterable[date], column: str = "fecha_carga") -> Column:
    """Build a predicate matching any of ``days`` that can be pushed down to the scan.

    Uses SQL date literals because ``isin`` fails on dates before the year 1000, which a mistyped
    file name can produce.
    """
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
    return expr(f"{column} IN ({date_literals})") if date_literals else lit(False)


def slice_filter(columns: Sequence[str], slices: Collection[Sequence]) -> Column:
    """Build a predicate matching rows whose ``columns`` equal one of the keys in ``slices``.

    The first column must be a date. It is checked first because that is cheap and allows
    predicate pushdown.
    """
    date_predicate = date_filter(
        (date.fromisoformat(str(key[0])) for key in slices), columns[0]
    )
    return date_predicate & concat_ws("/", *columns).isin(
        {"/".join(map(str, key)) for key in slices}
    )
