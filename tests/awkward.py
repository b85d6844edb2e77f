"""Generators for small random tables that cover edge cases. All data is synthetic."""

import hashlib
from datetime import datetime, timedelta
from random import Random

from duebook.model import (
    CLIENT,
    COMPANY,
    CONTRACT,
    INBOX_FILES,
    DEVICE,
    DISTRIBUTOR,
    FACT,
    LEDGER,
    NUMBER_COLUMNS,
    PHONE_COLUMNS,
    INBOX_RECORDS,
    REPORT_COLUMNS,
    RUN_LOG,
    STAGING,
    TEAM,
    TEAM_COLUMNS,
    Table,
)
from tests.support import day

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "null",
    "ñ",
    'a"b',
    "a\nb",
    "a;b,c",
    "a\\",
    "\uffee",
    "😀",
]
COMPANIES = ["E1", "E10", "Ñ [2]*", "a/b=%", ""]
CONTRACTS = ["", " 1", "01", "😀", "\uffee", *map(str, range(1, 21))]
AMOUNTS = [
    None,
    "0",
    "0",
    "0.01",
    "-1",
    "30",
    "100",
    "0.00000001",
    "12345678901.12345678",
]
RAW_AMOUNTS = [
    None,
    "",
    " NULL ",
    "0",
    "0,00",
    "1.234,56",
    " -3,5",
    "1234.56",
    "2E1",
    ",5",
]
VALUES = {
    "cedula": [
        None,
        "",
        "01",
        "1",
        "1 ",
        "😀😀😀😀",
        "9999999999",
        "9999999999",
        "9999999999",
    ],
    "imei": [None, "", "000", "000", "41", "42", "43", "44"],
    "fecha_venta": [None, "", " ", "2024-02-29", " 2025-01-31 00:00:00", "2025-06-01"],
    "estado_dispositivo": [None, "ACTIVO", "BLOQUEADO", "LIBERADO"],
    "grupo": [None, "", "A", "A"],
    "correo_cliente": [None, "", "a", "@", "a@b@example.test"],
    **dict.fromkeys(
        PHONE_COLUMNS, [*[None] * 9, "", "0-0", "12", "1-2", "012", "3456", "7", "٧"]
    ),
    **dict.fromkeys(TEAM_COLUMNS, [*[None] * 6, "", "a", "a|", "|a"]),
    **dict.fromkeys(NUMBER_COLUMNS, AMOUNTS),
    "dias_impago": [
        None,
        "-9000",
        "-3",
        "0",
        "0.5",
        "4",
        "30",
        "30.5",
        "60",
        "90",
        "91",
    ],
}
HEADER_VARIANTS = {
    "numero_contrato": ["Nº CONTRATO", "N° Contrato"],
    "cedula": ["CÉDULA", " Ce\u0301dula "],
    "fecha_venta": ["FECHA DE VENTA"],
}
NON_REPORT_NAMES = ["RV_E10 .csv", "RV_E1 1.CSV", "../RV_E1 1.csv"]
CORRUPTION_TYPES = [
    "date",
    "no_header",
    "clash",
    "short",
    "open_quote",
    "number",
    "sale_date",
    "duplicate",
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for every table, deterministically for a given seed."""
    rng = Random(seed)
    dimensions = _dimensions(rng)
    files, records = _generate_deliveries(rng)
    return {
        **dimensions,
        STAGING: _generate_staging(rng),
        FACT: _generate_fact(rng, dimensions),
        INBOX_FILES: files,
        INBOX_RECORDS: records,
        LEDGER: _generate_ledger(rng, files, records),
        RUN_LOG: _generate_runs(rng),
    }


def content(file: dict, records: list[dict]) -> bytes:
    """Return the contents of a delivered file as bytes."""
    text_by_id = {
        r["registro_id"]: r["texto"]
        for r in records
        if r["archivo_id"] == file["archivo_id"]
    }
    lines = [file["encabezado"], *map(text_by_id.get, sorted(text_by_id))]
    return "".join(f"{line}\n" for line in lines if line is not None).encode()


def _values(rng: Random, columns=REPORT_COLUMNS) -> dict:
    return {name: rng.choice(VALUES.get(name, TEXTS)) for name in columns}


def _dimensions(rng: Random) -> dict[Table, list[dict]]:
    teams = [_values(rng, TEAM_COLUMNS) for _ in range(12)]
    teams_by_hash = {
        hashlib.md5(
            "|".join(name or "" for name in team.values()).encode()
        ).hexdigest(): team
        for team in teams
    }
    members = {
        COMPANY: ["E1", "Ñ [2]*", "a/b=%", "unused"],
        CLIENT: [
            "",
            "01",
            "9999999999",
            "😀😀😀😀",
            *(f"stored {n}" for n in range(8)),
        ],
        DEVICE: ["000", "41", "stored"],
        CONTRACT: CONTRACTS[:18],
        DISTRIBUTOR: ["", "a", "😀", "\uffee", *(f"shop {n}" for n in range(12))],
        TEAM: list(teams_by_hash),
    }
    tables = {}
    for dimension, natural_keys in members.items():
        surrogate_keys = rng.sample(range(1, 60), len(natural_keys))
        tables[dimension] = [
            {dimension.key: surrogate_key, dimension.natural_key: natural_key}
            | _values(rng, dimension.attributes)
            for surrogate_key, natural_key in zip(
                surrogate_keys, natural_keys, strict=True
            )
        ]
    for team in tables[TEAM]:
        team.update(teams_by_hash[team[TEAM.natural_key]])
    for contract in tables[CONTRACT]:
        contract["fecha_venta"] = rng.choice([None, day(-400), day(0), day(40)])
    return tables


def _generate_staging(rng: Random) -> list[dict]:
    rows = []
    for company in COMPANIES:
        for day_offset in rng.sample([-1, 0, 2, 6, 7, 8], 3):
            partition = {"fecha_carga": day(day_offset), "empresa": company}
            contracts = [None, *rng.sample(CONTRACTS, rng.choice([0, 6, 12]))]
            rows += [
                _values(rng) | partition | {"numero_contrato": contract}
                for contract in contracts
            ]
            corruption = rng.choice([None, None, None, "copy", "variant", "sale_date"])
            if corruption == "sale_date":
                rows[-1]["fecha_venta"] = rng.choice(["2025-02-30", "null", "2025-06"])
            elif corruption:
                rows.append(
                    rows[-1] | ({"plazo": "other"} if corruption == "variant" else {})
                )
    paid_off = {"numero_contrato": "paid off", "imei": "45", "monto_por_cobrar": "0"}
    latest_row = max(rows, key=lambda row: row["fecha_carga"])
    return [*rows, latest_row | paid_off | {"estado_dispositivo": "BLOQUEADO"}]


def _generate_fact(rng: Random, dimensions: dict[Table, list[dict]]) -> list[dict]:
    unmatched_key = 99
    keys = {
        d.key: [*(row[d.key] for row in rows), unmatched_key]
        for d, rows in dimensions.items()
    }
    return [
        {
            **{name: rng.choice([None, *choices]) for name, choices in keys.items()},
            **_values(rng, (*NUMBER_COLUMNS, "imei", "plazo")),
            "fecha_carga": day(day_offset),
            "empresa_key": company_key,
            "contrato_key": rng.choice(keys["contrato_key"]),
            "numero_contrato": contract,
        }
        for company_key in [*keys["empresa_key"][:3], unmatched_key]
        for day_offset in rng.sample([-130, -31, -30, -15, -8, -1, 0, 2, 5, 6], 8)
        for contract in rng.sample(CONTRACTS, 20)
    ]


def _generate_deliveries(rng: Random) -> tuple[list[dict], list[dict]]:
    deliveries = []
    for corruption in [*CORRUPTION_TYPES, *[None] * 9]:
        company = rng.choice(COMPANIES[:3])
        date_text = rng.choice(
            ["02-05-2025", "06-05-2025", "07-05-2025 08-05-2025", "1+1 100% é"]
        )
        name = f"RV_{company} {'31-04-2025' if corruption == 'date' else date_text} {len(deliveries)}.csv"
        delimiter = {"E1": ";", "E10": ","}.get(company, "|")
        received_day = rng.choice([7, 8])
        deliveries.append(
            (
                company,
                name,
                received_day,
                delimiter,
                _generate_lines(rng, delimiter, corruption),
            )
        )
    for company, name, _, delimiter, lines in rng.sample(deliveries, 9):
        redeliveries = [
            (name, lines),
            (name, _generate_lines(rng, delimiter, None)),
            (f"{name}.csv", lines),
        ]
        name, lines = rng.choice(redeliveries)
        deliveries.append((company, name, 9, delimiter, lines))
    deliveries += [("E1", name, 7, ";", ["cedula", "1"]) for name in NON_REPORT_NAMES]

    files, records = [], []
    for file_id, (company, name, received_day, delimiter, lines) in enumerate(
        reversed(deliveries)
    ):
        file = (file_id, company, name, day(received_day), delimiter, lines[0])
        files.append(dict(zip(INBOX_FILES.columns, file, strict=True)))
        for text in lines[1:]:
            records.append(
                {"registro_id": 3 * len(records), "archivo_id": file_id, "texto": text}
            )
    rng.shuffle(records)
    return files, records


def _generate_lines(
    rng: Random, delimiter: str, corruption: str | None
) -> list[str | None]:
    """Generate a CSV file's header and records, applying the given corruption type if any."""

    def format_line(values) -> str:
        def format_field(value: str | None) -> str:
            if value is None or (value and not set(value) & {delimiter, '"', "\n"}):
                return value or ""
            return '"{}"'.format(value.replace('"', '""'))

        return delimiter.join(map(format_field, values))

    if corruption == "no_header":
        return [None]
    required_columns = {"numero_contrato", "fecha_venta", "costo", "nota"}
    columns = sorted(required_columns.union(rng.sample(REPORT_COLUMNS, 26)))
    rng.shuffle(columns)
    headers = [
        rng.choice(HEADER_VARIANTS.get(n, [n.upper().replace("_", " ")]))
        for n in columns
    ]
    has_records = corruption or rng.random() < 0.85
    contracts = [None, None, *rng.sample(CONTRACTS, 8)] if has_records else []
    rows = [
        _values(rng, columns)
        | {name: rng.choice(RAW_AMOUNTS) for name in NUMBER_COLUMNS}
        | {"numero_contrato": contract}
        for contract in contracts
    ]
    overrides = {
        "number": {"costo": "1,2,3"},
        "sale_date": {"fecha_venta": "22/06/2025"},
        "duplicate": {"numero_contrato": contracts and contracts[2]},
    }
    if corruption in overrides:
        rows[-1] |= overrides[corruption]
    if corruption == "clash":
        headers += ["x", "x", "x 2"]
    malformed_lines = {"short": [""], "open_quote": [f'1{delimiter}"cut off']}.get(
        corruption, []
    )
    bom = rng.choice(["", "\ufeff"])
    return [
        bom + format_line(headers),
        *(format_line(row[name] for name in columns) for row in rows),
        *malformed_lines,
    ]


def _generate_ledger(rng: Random, files: list[dict], records: list[dict]) -> list[dict]:
    entries = []
    for index, file in enumerate(rng.sample(files, 9)):
        digest = hashlib.sha256(content(file, records)).hexdigest()
        entries.append(
            {
                "id": 40 - 3 * index,
                "empresa": file["empresa"],
                "nombre_archivo": (
                    f"old {index}" if index % 3 == 1 else file["nombre_archivo"]
                ),
                "hash_archivo": "other bytes" if index % 3 == 2 else digest,
                "fecha_carga": rng.choice([None, day(2), day(6)]),
                "filas": rng.choice([None, 0, 20]),
                "procesado_at": datetime(2025, 5, 6, rng.choice([6, 7])),
            }
        )
    return entries


def _generate_runs(rng: Random) -> list[dict]:
    start_time = datetime(2025, 3, 30, 1, 59, 59, 999_999)
    end_times = [
        None,
        start_time + timedelta(seconds=7200.5),
        start_time - timedelta(days=1),
    ]
    return [
        {
            "run_id": run_id,
            "job_name": rng.choice(["etl", "upkeep"]),
            "empresa": rng.choice([None, *COMPANIES[:2]]),
            "fecha_carga": rng.choice([None, day(-1), day(1), day(2), day(5)]),
            "started_at": start_time,
            "finished_at": rng.choice(end_times),
            "status": rng.choice(["running", "failed", "success", "Success"]),
            "rows_loaded": rng.choice([None, 7]),
            "error_msg": rng.choice([None, "", "a\nb ", "😀" * 2100]),
        }
        for run_id in rng.sample(range(1, 200), 30)
    ]
