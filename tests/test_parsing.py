"""Tests for parsing fields, headers, numbers and dates. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, struct

from duebook.functions import parsing
from duebook.functions.fields import build_dialect_patterns, split_fields
from duebook.model import INBOX_FILES
from duebook.operators.records import with_layout
from tests import one_by_one
from tests.support import day, evaluate, create_df

UNPARSEABLE = "unreadable"


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def try_parse(parser, *args):
    try:
        return parser(*args)
    except ValueError:
        return UNPARSEABLE


def parse_fields(spark, records, delimiter: str) -> list:
    return evaluate(
        spark,
        split_fields(col("text"), build_dialect_patterns(lit(delimiter))),
        records,
    )


def parse_numbers(spark, texts) -> list:
    parsed = parsing.european_number(col("text"))
    parse_result = struct(parsed, parsing.is_bad_number(col("text"), parsed))
    return [
        UNPARSEABLE if is_invalid else value
        for value, is_invalid in evaluate(spark, parse_result, list(texts))
    ]


def detect_layouts(spark, headers) -> list:
    files_df = create_df(
        spark, INBOX_FILES, [{"delimitador": ";", "encabezado": h} for h in headers]
    )
    return with_layout(files_df).collect()


@pytest.mark.parametrize("delimiter", [";", "|", "\t", "^", "]", "\\"])
def test_split_fields_matches_strict_csv_reader_on_all_short_records(spark, delimiter):
    records = all_texts(f'a"\n\r{delimiter}', 6)
    reference_results = (
        try_parse(one_by_one.read_csv, f"{text}\n", delimiter) for text in records
    )
    expected = [result[0] if len(result) == 1 else None for result in reference_results]
    assert parse_fields(spark, records, delimiter) == expected


def test_long_quoted_field_is_not_truncated(spark):
    value = 'x"' * 300_000
    record = '"{}";end'.format(value.replace('"', '""'))
    assert parse_fields(spark, [record], ";") == [[value, "end"]]


@pytest.mark.parametrize("delimiter", ["", ";;"])
def test_delimiter_must_be_one_character(spark, delimiter):
    assert parse_fields(spark, ["a"], delimiter) == [None]


def test_headers_are_normalized_to_canonical_names(spark):
    cases = {
        "Nº CONTRATO;CÉDULA;FECHA DE VENTA": [
            "numero_contrato",
            "cedula",
            "fecha_venta",
        ],
        '\ufeff"N° Contrato";  Teléfono 1 ': ["numero_contrato", "telefono_1"],
        "Teléfono;TELEFONO;telefono": ["telefono", "telefono_2", "telefono_3"],
        'ＩＭＥＩ;"a;b";Straße': ["imei", "a_b", "strae"],
    }
    assert {
        file.encabezado: file.names for file in detect_layouts(spark, cases)
    } == cases
    assert all(file.usable for file in detect_layouts(spark, cases))


def test_invalid_headers_are_marked_unusable(spark):
    headers = [
        None,
        "",
        "cedula;",
        "cedula;¿?",
        "cedula,imei",
        'cedula;"imei',
        "imei;a;a;a_2",
    ]
    assert not any(file.usable for file in detect_layouts(spark, headers))


def test_parses_european_numbers(spark):
    cases = {
        "1.234,56": Decimal("1234.56"),
        " 7 ": 7,
        "-9.131": -9131,
        "1234.56": 123456,
        "0,000000005": Decimal("0.00000001"),
        "-0,000000005": Decimal("-0.00000001"),
        "99999999999999999999,999999994": Decimal("99999999999999999999.99999999"),
        "1E-999999999": 0,
        "0E999999999": 0,
        **dict.fromkeys([None, "", "  ", "null", " NuLL "]),
        **dict.fromkeys(
            ["$ 5", "-", "1,2,3", "NaN", "\t7", "7\n", "٧", "1E20"], UNPARSEABLE
        ),
        "99999999999999999999,999999995": UNPARSEABLE,
        "1E999999999": UNPARSEABLE,
    }
    assert dict(zip(cases, parse_numbers(spark, cases), strict=True)) == cases


def test_number_parsing_matches_exact_reference_on_all_short_strings(spark):
    texts = all_texts("05.,-e ", 5)
    assert parse_numbers(spark, texts) == [
        try_parse(one_by_one.number, text) for text in texts
    ]


def test_parses_sale_dates(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        " 2025-06-22 23:59:59 ": date(2025, 6, 22),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys([None, "", "  "]),
        **dict.fromkeys(
            ["2025-02-29", "2025-06", "22/06/2025", "20250622", "null"], UNPARSEABLE
        ),
        **dict.fromkeys(
            ["0000-01-01", "2025-06-22 24:00:00", "2025-06-22\n"], UNPARSEABLE
        ),
    }
    parse_result = struct(
        parsing.sale_date(col("text")), parsing.is_invalid_sale_date(col("text"))
    )
    actual = [
        UNPARSEABLE if is_invalid else value
        for value, is_invalid in evaluate(spark, parse_result, list(cases))
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_report_date_is_first_date_in_filename(spark):
    cases = {
        "RV_E1 22-06-2026.csv": date(2026, 6, 22),
        "RV_E1 02-05-2025 sent 16-05-2025.csv": day(2),
        "RV_E1 902-05-20259.csv": day(2),
        "RV_E1 2025-05-02.csv": day(20),
        "RV_E1 31-04-2025 01-05-2025.csv": None,
        "RV_E1 01-01-0000.csv": None,
    }
    report_date = parsing.parse_report_date(col("text"), received=lit(day(20)))
    assert evaluate(spark, report_date, list(cases)) == list(cases.values())


def test_exponent_overflow_returns_null_without_raising(spark):
    texts = [
        "1e2147483647",
        "12e2147483646",
        "-1E99999999999",
        "1e20",
        "1e19",
        "0e2147483647",
    ]
    numbers = evaluate(spark, parsing.european_number(col("text")), texts)
    assert numbers == [*[None] * 4, 10**19, 0]
