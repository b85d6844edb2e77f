"""Sort keys for selecting one row per group with ``min``.

Unlike a window function, ``min`` over a struct is partially aggregated before the shuffle, so
skewed keys cost no more than other keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    negative,
    struct,
    translate,
    unix_date,
)

_HEX_DIGITS = "0123456789ABCDEF"


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Build struct fields that sort by ``columns`` with nulls last, preserving the column names."""
    return [
        field
        for name in columns
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]


def descending_text_key(text: Column) -> Column:
    """Build a sort key whose ascending order is the descending code point order of ``text``."""
    # The "~" terminator sorts above every hex digit, so a prefix sorts after longer strings.
    return concat(translate(F.hex(text), _HEX_DIGITS, _HEX_DIGITS[::-1]), lit("~"))


@dataclass(frozen=True)
class LoadOrder:
    """Ascending and descending sort keys for the logical load order of slices."""

    oldest_first: Column
    newest_first: Column

    @classmethod
    def by_slice(cls) -> "LoadOrder":
        """Order by report date, then company."""
        descending_key = struct(
            negative(unix_date("fecha_carga")).alias("day"),
            descending_text_key(col("empresa")).alias("company"),
        )
        return cls(struct("fecha_carga", "empresa"), descending_key)

    @classmethod
    def by_position(cls, column: str) -> "LoadOrder":
        """Order by a sequence number that increases with each load."""
        return cls(col(column), negative(column))
