"""Collections worklists: clients to call and devices to lock, unlock or review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    struct,
    when,
)

from duebook.functions.labels import (
    PREVENTIVE,
    in_arrears,
    in_collection_class,
    is_active,
    with_labels,
)
from duebook.functions.money import total
from duebook.functions.parsing import is_valid_phone_or_serial, is_valid_identity_number
from duebook.model import (
    CLIENT,
    CONTRACT_ID_COLUMNS,
    NAME_COLUMNS,
    PHONE_COLUMNS,
    RULE_INPUT_COLUMNS,
    SLICE_COLUMNS,
)
from duebook.operators.numbering import number_rows
from duebook.operators.slices import in_slices
from duebook.operators.star import Star
from duebook.reports.portfolio import arrears_measures

# Financed device states, as reported by the companies.
IN_USE = "ACTIVO"
LOCKED = "BLOQUEADO"
RELEASED = "LIBERADO"


def build_worklist(star: Star, notice_days: int = 3) -> DataFrame:
    """Build each company's collections call list, ranked by ``prioridad``.

    Contracts in arrears rank first, then instalments due within ``notice_days``, each by amount due
    descending. Contracts with no amount due are excluded. ``telefono`` is the client's first
    non-placeholder number. A placeholder identity number maps many people to one client row, so
    those contracts have ``identificado`` set to false and a null name and phone.
    """
    phone = coalesce(
        *(when(is_valid_phone_or_serial(col(c)), col(c)) for c in PHONE_COLUMNS)
    )
    has_valid_id = is_valid_identity_number(col("cedula"))
    contact_cols = (
        when(has_valid_id, col(c)).alias(c) for c in (*NAME_COLUMNS, "telefono")
    )
    is_due_soon = in_collection_class(PREVENTIVE) & (col("dias_impago") >= -notice_days)
    amount_due = when(in_arrears(), col("valor_en_mora")).otherwise(col("valor_cuota"))
    worklist = (
        star.current()
        .where((in_arrears() | is_due_soon) & (amount_due > 0))
        .rows({CLIENT: ("cedula", *NAME_COLUMNS, phone.alias("telefono"))})
        .select(
            *SLICE_COLUMNS,
            "numero_contrato",
            "cedula",
            has_valid_id.alias("identificado"),
            *contact_cols,
            "clasificacion",
            "dias_impago",
            amount_due.alias("importe"),
        )
    )
    sort_cols = [desc(in_arrears()), desc_nulls_last("importe"), "numero_contrato"]
    return number_rows(worklist, "prioridad", sort_cols, within=["empresa"])


def find_lock_mismatches(staging_df: DataFrame, grace_days: int = 3) -> DataFrame:
    """Find devices whose lock state is inconsistent with their contracts.

    ``accion`` is the recommended action: review a released device that still has a balance
    (``revisar``), lock one with any contract in arrears beyond ``grace_days``, unlock one with no
    contracts in arrears, or release one whose contracts are all paid off. Each row reports the
    contract with the most days past due. Placeholder serial numbers are excluded.

    Reads each company's latest staged slice, because the contract dimension merges contracts from
    different companies that share a contract number.
    """
    device_state = col("estado_dispositivo")
    flags = {
        "released_early": (device_state == RELEASED) & is_active(),
        "in_use": device_state == IN_USE,
        "locked": device_state == LOCKED,
        "owes": is_active(),
        "may_owe": ~col("monto_por_cobrar").eqNullSafe(0),
        "behind": in_arrears(),
        "long_behind": in_arrears() & (col("dias_impago") > grace_days),
    }
    action = expr("""CASE WHEN released_early THEN 'revisar'
            WHEN in_use AND long_behind THEN 'bloquear'
            WHEN locked AND owes AND NOT behind THEN 'desbloquear'
            WHEN (in_use OR locked) AND NOT may_owe THEN 'liberar' END""")
    latest_slices = staging_df.groupBy("empresa").agg(
        F.max("fecha_carga").alias("fecha_carga")
    )
    contracts = (
        with_labels(in_slices(staging_df, latest_slices))
        .where(isnotnull("numero_contrato") & is_valid_phone_or_serial(col("imei")))
        .groupBy("imei", *CONTRACT_ID_COLUMNS)
        .agg(
            *(F.max(name).alias(name) for name in RULE_INPUT_COLUMNS),
            *(bool_or(flag).alias(name) for name, flag in flags.items()),
        )
    )
    devices = contracts.groupBy("imei").agg(
        F.max(struct("dias_impago", *CONTRACT_ID_COLUMNS)).alias("worst"),
        count("*").alias("contratos"),
        total("monto_por_cobrar").alias("total_por_cobrar"),
        total("valor_en_mora").alias("total_mora"),
        *(bool_or(name).alias(name) for name in flags),
    )
    measure_cols = ("contratos", "total_por_cobrar", "total_mora")
    return devices.select(
        "imei", action.alias("accion"), "worst.*", *measure_cols
    ).dropna(subset="accion")


def find_shared_devices(star: Star) -> DataFrame:
    """Find devices used as collateral for multiple active contracts, across all companies."""
    return (
        star.current()
        .where(is_active() & is_valid_phone_or_serial(col("imei")))
        .rows()
        .groupBy("imei")
        .agg(
            count("*").alias("contratos"),
            count_distinct(CLIENT.key).alias("clientes"),
            total("monto_por_cobrar").alias("total_por_cobrar"),
            *arrears_measures(),
        )
        .where("contratos > 1")
    )
