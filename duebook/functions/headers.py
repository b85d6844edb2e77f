"""Normalization of raw file headers to canonical column names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    create_map,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

# Maps alternative header spellings to staging column names.
COLUMN_ALIASES = {
    "fecha_de_venta": "fecha_venta",
    "n_contrato": "numero_contrato",
    "no_contrato": "numero_contrato",
}


def normalize_headers(headers: Column) -> Column:
    """Normalize an array of headers to lower-case ASCII snake_case."""

    # Spark has no built-in Unicode normalization. This UDF only processes one row per file.
    @arrow_udf("array<string>")
    def normalize_unicode(lists: pa.Array) -> pa.Array:
        values = pc.ascii_lower(pc.utf8_normalize(lists.values, "NFKD"))
        return pa.ListArray.from_arrays(lists.offsets, values, mask=lists.is_null())

    return transform(normalize_unicode(headers), _normalize_header)


def suffix_duplicate_names(names: Column) -> Column:
    """Suffix the second and later occurrences of a name in an array with ``_2``, ``_3``, ..."""

    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        return when(occurrence == 1, name).otherwise(concat_ws("_", name, occurrence))

    return transform(names, add_suffix)


def _normalize_header(decomposed_title: Column) -> Column:
    ascii_only = regexp_replace(decomposed_title, r"\P{ASCII}", "")
    name = array_join(regexp_extract_all(ascii_only, lit("[a-z0-9]+"), 0), "_")
    aliases = create_map(
        *(lit(text) for pair in COLUMN_ALIASES.items() for text in pair)
    )
    return coalesce(try_element_at(aliases, name), name)
