"""Pure-Python reference implementation of the load, processing files and rows sequentially.

The Spark jobs load all files in one batch. Tests compare their output with this implementation.
"""

import hashlib
import re
import unicodedata
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from duebook.model import (
    CLIENT,
    COMPANY,
    CONTRACT,
    DEVICE,
    DIMENSIONS,
    FACT,
    FILE_ID_COLUMNS,
    LEDGER,
    NUMBER_COLUMNS,
    REPORT_COLUMNS,
    STAGING,
    TEAM_COLUMNS,
)
from duebook.sources.warehouse import Warehouse
from tests.support import sort_rows, collect_sorted_rows

UPDATED_BY_EVERY_LOAD = {
    CLIENT: CLIENT.attributes,
    DEVICE: ("marca", "modelo"),
    CONTRACT: ("grupo", "estado_dispositivo"),
}


def read_csv(text: str, delimiter: str) -> list[list[str | None]]:
    """Parse newline-terminated CSV text into records; raise ``ValueError`` on malformed quoting."""
    records = []
    values = []
    state = "start"
    value = ""
    for character in text:
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character in (delimiter, "\n"):
            values.append(None if state == "start" else value)
            state, value = "start", ""
            if character == "\n":
                records, values = [*records, values], []
        elif character == '"' and state != "bare":
            state, value = "quoted", value + '"' * (state == "closed")
        elif character in '"\r' or state == "closed":
            raise ValueError("broken quoting")
        else:
            state, value = "bare", value + character
    if state != "start":
        raise ValueError("open quote")
    return records


def normalize_column_names(header: list[str | None]) -> list[str]:
    """Convert a header to canonical column names, adding a numeric suffix to duplicates."""
    names = []
    for raw_name in header:
        ascii_chars = filter(str.isascii, unicodedata.normalize("NFKD", raw_name or ""))
        words = "".join(c if c.isalnum() else " " for c in ascii_chars).lower().split()
        match words:
            case ["n" | "no", "contrato"]:
                words = ["numero", "contrato"]
            case ["fecha", "de", "venta"]:
                words = ["fecha", "venta"]
        names.append("_".join(words))
    occurrences = (names[: index + 1].count(name) for index, name in enumerate(names))
    return [
        name if n == 1 else f"{name}_{n}"
        for name, n in zip(names, occurrences, strict=True)
    ]


def number(text: str | None) -> Decimal | None:
    """Parse a European-format number; raise ``ValueError`` if it is invalid or out of range."""
    text = (text or "").strip(" ")
    if text.lower() in ("", "null"):
        return None
    normalized = text.translate({ord("."): None, ord(","): "."})
    if not re.fullmatch(
        r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", normalized
    ):
        raise ValueError(text)
    if Decimal(normalized).copy_abs() >= Decimal("99999999999999999999.999999995"):
        raise ValueError(text)
    return Decimal(normalized).quantize(
        Decimal("1e-8"), ROUND_HALF_UP, Context(prec=40)
    )


def parse_sale_date(text: str | None) -> date | None:
    """Parse a sale date; raise ``ValueError`` if it is invalid."""
    if not (text := (text or "").strip(" ")):
        return None
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
        raise ValueError(text)
    return datetime(*map(int, re.findall(r"\d+", text))).date()


@dataclass
class ReferenceWarehouse:
    """In-memory warehouse: slices keyed by day and company, dimension members by natural key."""

    staging: dict = field(default_factory=dict)
    fact: dict = field(default_factory=dict)
    ledger: dict = field(default_factory=dict)
    members: dict = field(
        default_factory=lambda: {dimension: {} for dimension in DIMENSIONS}
    )

    def load(
        self,
        company: str,
        file_name: str,
        received_date: date,
        delimiter: str,
        data: bytes,
    ) -> str:
        """Load one file and return its status."""
        file_id = (company, file_name, hashlib.sha256(data).hexdigest())
        if file_id in self.ledger:
            return "omitido"
        try:
            date_match = re.search(r"\d\d-\d\d-\d{4}", file_name)
            day = (
                datetime.strptime(date_match[0], "%d-%m-%Y").date()
                if date_match
                else received_date
            )
            slice_values = {"fecha_carga": day, "empresa": company}
            rows = [row | slice_values for row in _rows(data, delimiter)]
            self.staging[day, company] = rows
            self.load_slice(day, company)
        except ValueError:
            return "failed"
        self.ledger[file_id] = (day, len(rows))
        return "success"

    def load_slice(self, day: date, company: str) -> None:
        """Load one staged slice into the star schema; raise ``ValueError`` if validation fails."""
        rows = [dict(row) for row in self.staging[day, company]]
        contracts = [row for row in rows if row["numero_contrato"] is not None]
        if len({row["numero_contrato"] for row in contracts}) < len(contracts):
            raise ValueError("repeated contract")
        for row in contracts:
            row["fecha_venta"] = parse_sale_date(row["fecha_venta"])
        for row in rows:
            hash_input = "|".join(row[name] or "" for name in TEAM_COLUMNS)
            row["oficial_credito_hash"] = hashlib.md5(hash_input.encode()).hexdigest()

        self.members[COMPANY].setdefault(company, {})
        for dimension, members in self.members.items():
            sort_columns = ("numero_contrato",) * (
                dimension in (CLIENT, DEVICE)
            ) + dimension.attributes
            for key in {row[dimension.natural_key] for row in rows} - {None}:
                candidates = (row for row in rows if row[dimension.natural_key] == key)
                first_row = min(
                    candidates,
                    key=lambda row: [(row[n] is None, row[n]) for n in sort_columns],
                )
                member = members.setdefault(
                    key, {n: first_row[n] for n in dimension.attributes}
                )
                member.update(
                    {n: first_row[n] for n in UPDATED_BY_EVERY_LOAD.get(dimension, ())}
                )
        self.fact[day, company] = contracts

    def assert_equal(self, warehouse: Warehouse) -> None:
        """Assert that staging, ledger, dimension and fact rows match, ignoring surrogate keys."""
        assert collect_sorted_rows(warehouse.read(STAGING)) == _flatten_slices(
            self.staging, STAGING.columns
        )
        assert collect_sorted_rows(
            warehouse.read(LEDGER), *FILE_ID_COLUMNS, "fecha_carga", "filas"
        ) == sort_rows((*file_id, *entry) for file_id, entry in self.ledger.items())
        fact_rows = warehouse.read(FACT).toArrow().to_pylist()
        for dimension, members in self.members.items():
            actual = warehouse.read(dimension).toArrow()
            expected = sort_rows(
                (key, *member.values()) for key, member in members.items()
            )
            assert collect_sorted_rows(actual, *dimension.columns[1:]) == expected
            natural_keys = dict(
                collect_sorted_rows(actual, dimension.key, dimension.natural_key)
            )
            assert len(natural_keys) == len(members)
            for row in fact_rows:
                row[dimension.natural_key] = natural_keys.get(row[dimension.key])
        columns = (
            "fecha_carga",
            *(d.natural_key for d in DIMENSIONS),
            *NUMBER_COLUMNS,
            "plazo",
        )
        assert _flatten_slices({"all": fact_rows}, columns) == _flatten_slices(
            self.fact, columns
        )


def _rows(data: bytes, delimiter: str) -> list[dict]:
    header, *records = read_csv(data.decode("utf-8-sig"), delimiter)
    names = normalize_column_names(header)
    if len(set(names) - {""}) < len(names) or not set(names) & set(REPORT_COLUMNS):
        raise ValueError("unusable header")
    raw_rows = [dict(zip(names, record, strict=True)) for record in records]
    return [
        {
            n: number(row.get(n)) if n in NUMBER_COLUMNS else row.get(n)
            for n in REPORT_COLUMNS
        }
        for row in raw_rows
    ]


def _flatten_slices(slices: dict, columns: tuple[str, ...]) -> list[tuple]:
    return sort_rows(
        tuple(row[n] for n in columns) for rows in slices.values() for row in rows
    )
