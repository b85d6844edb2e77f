"""Parsers for the number and date formats used in company reports.

Parsers return null for invalid input and never raise. ``is_bad_number`` and
``is_invalid_sale_date`` distinguish invalid input from intentionally blank values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from duebook.model import NUMBER_TYPE

# Accepted formats. Java's \d is ASCII only, and \z, unlike $, won't match before a final newline.
_BLANK_PATTERN = r"\A *+(?i:null)? *+\z"
_PLACEHOLDER_ID_PATTERN = r"\A *+(?i:null|0++|(\d)\1{5,}+)? *+\z"
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}[eE][+-]?\d++\z"
_SALE_DATE_PATTERN = (
    r"\A *+((?!0000)\d{4}-\d\d-\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *+\z"
)
_FILE_DATE_PATTERN = r"(\d\d)-(\d\d)-(\d{4})"


def is_blank_text(text: Column) -> Column:
    """Check whether text is empty, only spaces or the word ``null``. Null input returns null."""
    return text.rlike(_BLANK_PATTERN)


def is_valid_phone_or_serial(text: Column) -> Column:
    """Check whether a phone or serial number has a non-zero digit, ruling out placeholders."""
    return text.rlike("[1-9]")


def is_valid_identity_number(number: Column) -> Column:
    """Check that an identity number is not null, blank or a repeated-digit placeholder."""
    return number.isNotNull() & ~number.rlike(_PLACEHOLDER_ID_PATTERN)


def european_number(text: Column) -> Column:
    """Parse a number with dot thousands separators and a decimal comma: ``1.234,56`` is 1234.56.

    Dots are removed regardless of position, so ``1234.56`` parses as 123456.
    """
    normalized = replace(replace(trim(text), lit(".")), lit(","), lit("."))
    parsed = normalized.try_cast(NUMBER_TYPE)
    # Casting a huge exponent to decimal expands it digit by digit or raises, so check the
    # magnitude as a double first.
    magnitude = F.abs(normalized.try_cast("double"))
    scientific = when(magnitude < 1e-9, lit(0).cast(NUMBER_TYPE)).when(
        magnitude < 1e21, parsed
    )
    return when(normalized.rlike(_PLAIN_NUMBER_PATTERN), parsed).when(
        normalized.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific
    )


def is_bad_number(text: Column, parsed: Column) -> Column:
    """Check whether ``text`` is non-blank but ``european_number`` failed to parse it."""
    return parsed.isNull() & text.isNotNull() & ~is_blank_text(text)


def sale_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, allowing surrounding spaces and a trailing time of day."""
    return regexp_extract(text, _SALE_DATE_PATTERN, 1).try_cast("date")


def is_invalid_sale_date(text: Column) -> Column:
    """Check whether a sale date is non-blank but cannot be parsed."""
    return text.isNotNull() & (trim(text) != "") & sale_date(text).isNull()


def has_date_in_name(file_name: Column) -> Column:
    """Check whether a file name contains the pattern ``DD-MM-YYYY``."""
    return file_name.rlike(_FILE_DATE_PATTERN)


def parse_report_date(file_name: Column, received: Column) -> Column:
    """Parse the first ``DD-MM-YYYY`` in a file name, falling back to ``received`` if there is none.

    Returns null if the match is not a valid calendar date.
    """
    iso_date = regexp_replace(
        regexp_extract(file_name, _FILE_DATE_PATTERN, 0), _FILE_DATE_PATTERN, "$3-$2-$1"
    )
    return when(has_date_in_name(file_name), sale_date(iso_date)).otherwise(received)
