"""Warehouse table schemas and the merge policy of each dimension.

Column names are in Spanish to match the companies' reports and the analysts' dashboards. A *slice*
is the partition for one company (``empresa``) and one report date (``fecha_carga``). A load
accepts, rejects or replaces each slice as a unit.
"""

from collections.abc import Mapping
from dataclasses import dataclass

NUMBER_TYPE = "decimal(28,8)"
TOTAL_TYPE = "decimal(38,8)"

SLICE_COLUMNS = ("fecha_carga", "empresa")
# The slice columns in report order, as a list so they can be passed as join keys.
COMPANY_DAY_COLUMNS = ["empresa", "fecha_carga"]
CONTRACT_ID_COLUMNS = ("empresa", "numero_contrato")

# Canonical column names of the daily report, in staging order.
NUMBER_COLUMNS = (
    "costo",
    "entrada",
    "monto_total",
    "monto_por_cobrar",
    "valor_en_mora",
    "valor_cuota",
    "numero_cuota",
    "dias_impago",
)
NAME_COLUMNS = ("nombre_cliente", "apellido_cliente")
PHONE_COLUMNS = ("telefono_1", "telefono_2", "telefono_final", "telefono_ref")
CONTACT_COLUMNS = (*PHONE_COLUMNS, "direccion_cliente", "correo_cliente")
OFFICER_COLUMNS = (
    "oficial_credito_solicitud",
    "oficial_credito_archivos",
    "oficial_credito_contrato",
    "oficial_credito_llamada",
)
REPORT_COLUMNS = (
    "numero_contrato",
    "cedula",
    *NAME_COLUMNS,
    "distribuidor",
    "vendedor",
    "marca",
    "modelo",
    "imei",
    "fecha_venta",
    "grupo",
    "estado_dispositivo",
    "contrato_refinanciado",
    "plazo",
    *NUMBER_COLUMNS,
    *CONTACT_COLUMNS,
    *OFFICER_COLUMNS,
)

TEAM_COLUMNS = ("vendedor", *OFFICER_COLUMNS)
RULE_INPUT_COLUMNS = ("monto_por_cobrar", "valor_en_mora", "dias_impago")
LABEL_COLUMNS = ("clasificacion", "estado_dias")


def columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    """Map each column name to ``sql_type``, for use in a table definition."""
    return dict.fromkeys(names, sql_type)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and partitioning.

    ``slice_by`` lists the partition columns. Each partition is stored in its own directory and can
    be overwritten independently.
    """

    name: str
    types: Mapping[str, str]
    slice_by: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table with a surrogate key, a natural key and attributes, in that order.

    Attributes in ``overwritten`` take the latest loaded value, including nulls (SCD Type 1); the
    others keep their original value (SCD Type 0). Duplicate rows for a member within a slice are
    resolved by taking the first when ordered by ``tie_break`` and then by the attributes.
    """

    overwritten: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = ()
    mandatory: bool = False

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def natural_key(self) -> str:
        return self.columns[1]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.columns[2:]


STAGING = Table(
    "staging_reporte",
    {
        "fecha_carga": "date",
        "empresa": "string",
        **{
            name: NUMBER_TYPE if name in NUMBER_COLUMNS else "string"
            for name in REPORT_COLUMNS
        },
    },
    slice_by=SLICE_COLUMNS,
)

COMPANY = Dimension(
    "dim_empresa", {"empresa_key": "bigint", "empresa": "string"}, mandatory=True
)
CLIENT = Dimension(
    "dim_cliente",
    {
        "cliente_key": "bigint",
        **columns_of_type("string", "cedula", *NAME_COLUMNS, *CONTACT_COLUMNS),
    },
    overwritten=(*NAME_COLUMNS, *CONTACT_COLUMNS),
    tie_break=("numero_contrato",),
)
DEVICE = Dimension(
    "dim_dispositivo",
    {
        "dispositivo_key": "bigint",
        **columns_of_type("string", "imei", "marca", "modelo"),
    },
    overwritten=("marca", "modelo"),
    tie_break=("numero_contrato",),
)
CONTRACT = Dimension(
    "dim_contrato",
    {
        "contrato_key": "bigint",
        "numero_contrato": "string",
        "fecha_venta": "date",
        **columns_of_type(
            "string", "grupo", "estado_dispositivo", "contrato_refinanciado"
        ),
    },
    overwritten=("grupo", "estado_dispositivo"),
    mandatory=True,
)
TEAM = Dimension(
    "dim_oficiales_credito",
    {
        "oficial_credito_key": "bigint",
        **columns_of_type("string", "oficial_credito_hash", *TEAM_COLUMNS),
    },
)
DISTRIBUTOR = Dimension(
    "dim_distribuidor", {"distribuidor_key": "bigint", "distribuidor": "string"}
)
DIMENSIONS = (COMPANY, CLIENT, DEVICE, CONTRACT, TEAM, DISTRIBUTOR)
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

FACT = Table(
    "fact_snapshot",
    {
        "fecha_carga": "date",
        **columns_of_type("bigint", *FOREIGN_KEYS),
        **columns_of_type("string", "numero_contrato", "imei"),
        **columns_of_type(NUMBER_TYPE, *NUMBER_COLUMNS),
        **columns_of_type("string", "plazo", *LABEL_COLUMNS),
    },
    slice_by=("fecha_carga", "empresa_key"),
)

RUN_LOG = Table(
    "job_run",
    {
        "run_id": "bigint",
        **columns_of_type("string", "job_name", "empresa"),
        "fecha_carga": "date",
        **columns_of_type("timestamp_ntz", "started_at", "finished_at"),
        "status": "string",
        **columns_of_type("bigint", "rows_read", "rows_loaded", "bytes_file"),
        "error_msg": "string",
    },
)

FILE_ID_COLUMNS = ("empresa", "nombre_archivo", "hash_archivo")
LEDGER = Table(
    "archivo_procesado",
    {
        "id": "bigint",
        **columns_of_type("string", *FILE_ID_COLUMNS),
        "fecha_carga": "date",
        "filas": "bigint",
        "procesado_at": "timestamp_ntz",
    },
)

# Landing tables for incoming files: one row per file, and one row per raw CSV record.
INBOX_FILES = Table(
    "inbox_archivo",
    {
        "archivo_id": "bigint",
        **columns_of_type("string", "empresa", "nombre_archivo"),
        "fecha_recibido": "date",
        **columns_of_type("string", "delimitador", "encabezado"),
    },
)
INBOX_RECORDS = Table(
    "inbox_registro",
    {**columns_of_type("bigint", "registro_id", "archivo_id"), "texto": "string"},
)
