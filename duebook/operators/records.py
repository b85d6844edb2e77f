"""Parse raw CSV records of any layout into typed report rows.

``files_df`` has ``archivo_id``, ``delimitador`` and ``encabezado`` (the raw header), and
``records_df`` has ``registro_id``, ``archivo_id`` and ``texto``. Each header is parsed into a small
*layout* that is joined to the file's records, so a single scan reads files with different schemas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    regexp_replace,
    split,
    transform,
    zip_with,
)

from duebook.functions.fields import build_dialect_patterns, split_fields
from duebook.functions.headers import normalize_headers, suffix_duplicate_names
from duebook.functions.parsing import european_number, is_bad_number
from duebook.model import NUMBER_COLUMNS, REPORT_COLUMNS
from duebook.operators.lookup import Lookup, attach
from duebook.operators.validation import first_fault, validate_rows
from duebook.sizing import join_per_file


def get_canonical_names() -> Column:
    """Return the canonical report column names as an array."""
    return split(lit(",".join(REPORT_COLUMNS)), ",")


def with_layout(files_df: DataFrame) -> DataFrame:
    """Parse each header into raw ``titles``, canonical ``names`` and a ``usable`` flag.

    Both arrays are null for a missing or malformed header. A usable header has distinct, non-empty
    names, at least one of which is a report column.
    """
    header = regexp_replace("encabezado", r"\A\uFEFF", "")
    fields = split_fields(header, build_dialect_patterns(col("delimitador")))
    raw_names = transform(fields, lambda field: coalesce(field, lit("")))
    names = col("names")
    is_usable = (
        (array_size(array_distinct(names)) == array_size(names))
        & ~array_contains(names, "")
        & arrays_overlap(names, get_canonical_names())
    )
    return (
        files_df.withColumn("titles", raw_names)
        .withColumn("names", _evaluate_once(normalize_headers(col("titles"))))
        .withColumn("names", suffix_duplicate_names(names))
        .withColumn("usable", coalesce(is_usable, lit(False)))
    )


def split_records(
    records_df: DataFrame,
    layouts_df: DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
    file_columns: Sequence[str] = (),
) -> DataFrame:
    """Split records into string ``columns`` and add a ``well_formed`` flag.

    Only files with a usable layout are included. Columns missing from a file are null, as are all
    ``columns`` of a malformed record. ``file_columns`` are copied from each record's file.
    """
    parse_specs_df = layouts_df.where("usable").select(
        "archivo_id",
        *file_columns,
        build_dialect_patterns(col("delimitador")).alias("_dialect"),
        array_size("names").alias("_width"),
        *(
            F.expr(f"int(array_position(names, '{name}') - 1) AS _at_{name}")
            for name in columns
        ),
    )
    joined_df = attach(
        records_df,
        Lookup(parse_specs_df, "archivo_id", mandatory=True),
        spread_by=["registro_id"],
    )
    wrapped_fields = array(split_fields(col("texto"), col("_dialect")))
    valid_fields = get(
        F.filter(wrapped_fields, lambda x: array_size(x) == col("_width")), 0
    )
    return joined_df.withColumn("_values", _evaluate_once(valid_fields)).selectExpr(
        *records_df.columns,
        *file_columns,
        "_values IS NOT NULL AS well_formed",
        *(f"get(_values, _at_{name}) AS {name}" for name in columns),
    )


def parse_numeric_columns(
    df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Parse numeric strings as decimals and count the unparseable fields in ``invalidos``."""
    raw_values = array(*columns)
    numbers = col("_numbers")
    # Referencing the numbers inside a lambda would re-parse them for every field.
    invalid_flags = array_remove(zip_with(raw_values, numbers, is_bad_number), False)
    parsed_cols = {name: numbers[index] for index, name in enumerate(columns)}
    return (
        df.withColumn("_numbers", transform(raw_values, european_number))
        .withColumns({"invalidos": array_size(invalid_flags), **parsed_cols})
        .drop("_numbers")
    )


def validate_files(layouts_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add each dated file's record count (``registros``) and first failed check (``fallo``).

    ``parsed_df`` holds the records after ``split_records`` and ``parse_numeric_columns``, so
    ``registros`` is 0 for a file without a usable layout.
    """
    validation_df = validate_rows(
        parsed_df,
        ["archivo_id"],
        record=~col("well_formed"),
        number=col("invalidos") > 0,
    )
    is_inaccessible = (
        isnull("hash_archivo") if "hash_archivo" in layouts_df.columns else lit(False)
    )
    file_error = first_fault(
        access=is_inaccessible, date=isnull("fecha_carga"), header=~col("usable")
    )
    return join_per_file(layouts_df, validation_df, "archivo_id").withColumns(
        {
            "registros": coalesce("registros", lit(0)),
            "fallo": coalesce(file_error, "fallo"),
        }
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is not inlined into downstream filters."""
    return explode(array(expr))
