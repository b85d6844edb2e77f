"""Validation checks that a staged slice must pass to be loaded into the star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, when

from duebook.functions.days import slice_filter
from duebook.functions.parsing import is_invalid_sale_date
from duebook.model import SLICE_COLUMNS

# Rejection reasons for a file or slice, in order of precedence.
ERROR_MESSAGES = {
    "access": "the file is gone, or the load may not open it",
    "date": "the day in the file's name is not a calendar date",
    "header": "the header is missing or unreadable, repeats a name or names no known column",
    "record": "a record has broken quoting, undecodable bytes or the wrong number of fields",
    "number": "a numeric field is not a number",
    "sale_date": "a contract has an unreadable sale date",
    "duplicate": "a contract number occurs more than once",
}
# Errors that can be traced to a specific record.
RECORD_ERROR_TYPES = ("record", "number", "sale_date", "duplicate")
# Errors that are allowed in staging but rejected when loading the star schema.
STAR_ERROR_TYPES = ("sale_date", "duplicate")


def has_invalid_sale_date() -> Column:
    """Check whether a row has a contract whose sale date the contract dimension cannot store."""
    return isnotnull("numero_contrato") & is_invalid_sale_date(col("fecha_venta"))


def first_fault(**conditions: Column) -> Column:
    """Return the first error type in ``ERROR_MESSAGES`` whose condition is true, else null."""
    return coalesce(
        *(when(conditions[name], name) for name in ERROR_MESSAGES if name in conditions)
    )


def validate_rows(
    df: DataFrame, group_cols: Sequence[str], **error_conditions: Column
) -> DataFrame:
    """Return the row count (``registros``) and first error (``fallo``) per file or slice.

    The star schema checks always apply; ``error_conditions`` adds row-level checks. All checks run
    in a single pass, and only contract numbers and flags are shuffled.
    """
    error_conditions["sale_date"] = has_invalid_sale_date()
    per_contract_df = df.groupBy(*group_cols, "numero_contrato").agg(
        count("*").alias("copies"),
        *(
            bool_or(condition).alias(name)
            for name, condition in error_conditions.items()
        ),
    )
    is_duplicate = isnotnull("numero_contrato") & (col("copies") > 1)
    error_flags = {name: bool_or(name) for name in error_conditions}
    return per_contract_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("registros"),
        first_fault(duplicate=bool_or(is_duplicate), **error_flags).alias("fallo"),
    )


def validate_slices(staged_df: DataFrame) -> DataFrame:
    """Return each staged slice with its row count and rejection reason (``fallo``), if any."""
    return validate_rows(staged_df, SLICE_COLUMNS)


def filter_valid_slices(staged_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Drop the staged rows of slices rejected by ``validate_slices``."""
    rejected = validation_df.where(isnotnull("fallo")).select(*SLICE_COLUMNS).collect()
    return (
        staged_df.where(~slice_filter(SLICE_COLUMNS, rejected))
        if rejected
        else staged_df
    )
