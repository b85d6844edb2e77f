"""Strict splitting of CSV records into fields.

Spark's CSV reader supports one delimiter and one schema per scan, repairs malformed quoting and
skips blank lines. A load must read many schemas in one scan and reject malformed files, so records
are split with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

# Matches a quoted or unquoted field and its trailing delimiter (%1$s), anchored at the end of the
# previous match. Possessive quantifiers keep matching linear and avoid stack overflows on long
# fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^"\r\n%1$s]*+)%1$s'


def build_dialect_patterns(delimiter: Column) -> Column:
    """Build the patterns for ``split_fields`` from a delimiter. Evaluated once per file."""
    escaped = regexp_replace(delimiter, r"(\p{Punct})", r"\\$1")
    patterns = struct(
        delimiter.alias("delimiter"),
        escaped.alias("separator"),
        format_string(_FIELD_PATTERN, escaped).alias("field"),
    )
    return when(length(delimiter) == 1, patterns)


def split_fields(record: Column, patterns: Column) -> Column:
    """Split a record into an array of values, or return null if its quoting is malformed.

    A field is either enclosed in quotes, with inner quotes doubled, or free of quotes and line
    breaks. An empty field is null unless it is quoted. Most records have no quotes and use a plain
    split as a fast path.
    """
    delimiter = patterns["delimiter"]
    is_simple = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    matches = regexp_extract_all(concat(record, delimiter), patterns["field"], 1)
    # Matching stops at a malformed field, so check that the rejoined fields equal the record.
    validated = F.filter(
        array(matches), lambda fields: _join_fields(fields, delimiter) == record
    )
    fields = when(is_simple, split(record, patterns["separator"])).otherwise(
        get(validated, 0)
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _join_fields(fields: Column, delimiter: Column) -> Column:
    return call_function("array_join", fields, delimiter)
