"""Contract-level detail reports: one row per day, company and contract."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, isnotnull

from duebook.functions.days import date_filter
from duebook.functions.labels import with_labels
from duebook.functions.masking import mask_email, mask_number, mask_text
from duebook.model import (
    CLIENT,
    CONTACT_COLUMNS,
    CONTRACT,
    DEVICE,
    DISTRIBUTOR,
    FACT,
    LABEL_COLUMNS,
    NAME_COLUMNS,
    NUMBER_TYPE,
    PHONE_COLUMNS,
    RULE_INPUT_COLUMNS,
    SLICE_COLUMNS,
    TEAM,
    TEAM_COLUMNS,
    Table,
    columns_of_type,
)
from duebook.operators.numbering import number_rows
from duebook.operators.star import Star
from duebook.sizing import cache_metadata

# Contact details, price and down payment are intentionally excluded.
DETAIL = Table(
    "detalle_contratos",
    {
        "fecha_carga": "date",
        **columns_of_type(
            "string", "empresa", "numero_contrato", "cedula", *NAME_COLUMNS
        ),
        **columns_of_type("string", "marca", "modelo", "imei"),
        **columns_of_type(
            NUMBER_TYPE,
            *RULE_INPUT_COLUMNS,
            "monto_total",
            "valor_cuota",
            "numero_cuota"
        ),
        **columns_of_type("string", "plazo", *LABEL_COLUMNS),
        "fecha_venta": "date",
        **columns_of_type(
            "string", "grupo", "estado_dispositivo", "contrato_refinanciado"
        ),
        **columns_of_type("string", "distribuidor", *TEAM_COLUMNS),
    },
    slice_by=("fecha_carga",),
)
MASKED_DETAIL = Table(
    "detalle_enmascarado",
    {
        "fecha_carga": "date",
        **columns_of_type(
            "string", "empresa", "numero_contrato", "cedula", *CONTACT_COLUMNS
        ),
        **columns_of_type(NUMBER_TYPE, "monto_por_cobrar", "valor_en_mora"),
        "clasificacion": "string",
    },
    slice_by=("fecha_carga",),
)
# Dimension columns that each detail table depends on.
LOOKUP_COLUMNS = {
    DETAIL: {
        CONTRACT: CONTRACT.attributes,
        DEVICE: DEVICE.attributes,
        CLIENT: ("cedula", *NAME_COLUMNS),
        TEAM: TEAM_COLUMNS,
        DISTRIBUTOR: ("distribuidor",),
    },
    MASKED_DETAIL: {CLIENT: ("cedula", *CONTACT_COLUMNS)},
}


def contract_detail(star: Star) -> DataFrame:
    """Denormalise the labelled fact table and its six dimensions for analysts to import."""
    return star.rows(LOOKUP_COLUMNS[DETAIL]).select(*DETAIL.columns)


def masked_detail(star: Star) -> DataFrame:
    """Return shareable detail with names dropped and identity number and contact details masked."""
    masks = {name: mask_number(col(name)) for name in ("cedula", *PHONE_COLUMNS)}
    masks["direccion_cliente"] = mask_text(col("direccion_cliente"))
    masks["correo_cliente"] = mask_email(col("correo_cliente"))
    masked_cols = [mask.alias(name) for name, mask in masks.items()]
    return star.rows({CLIENT: masked_cols}).select(*MASKED_DETAIL.columns)


def list_contracts_for_day(star: Star, day: date | None) -> DataFrame:
    """List one day's contracts with labels and distributor, numbered by contract and company."""
    day_star = star.where(date_filter([day] if day else []))
    df = day_star.rows({CONTRACT: (), DISTRIBUTOR: ("distribuidor",)})
    key_cols = (*SLICE_COLUMNS, "numero_contrato")
    detail_cols = (*RULE_INPUT_COLUMNS, *LABEL_COLUMNS, "distribuidor")
    sort_cols = ["numero_contrato", "empresa"]
    numbered = number_rows(df.select(*key_cols, *detail_cols), "orden", sort_cols)
    return numbered.select(*key_cols, "orden", *detail_cols)


def get_latest_detail(star: Star, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` detail rows by date descending, company and contract number.

    The limit is applied before the wide dimension joins. The search starts with the latest date
    and expands the lookback only if it finds too few rows.
    """
    sort_cols = [desc("fecha_carga"), "empresa", "numero_contrato"]
    days = sorted(
        day
        for (day,) in cache_metadata(
            star.fact.select("fecha_carga").distinct()
        ).collect()
    )
    lookback = 1
    while True:
        recent = star.where(date_filter(days[-lookback:]))
        top_rows = cache_metadata(
            recent.rows({CONTRACT: ()})
            .orderBy(*sort_cols)
            .limit(limit)
            .select(*FACT.columns)
        )
        if lookback >= len(days) or len(top_rows.collect()) == limit:
            return (
                contract_detail(star.with_fact(top_rows))
                .orderBy(*sort_cols)
                .limit(limit)
            )
        lookback *= 8


def get_staged_contract_rows(
    staging_df: DataFrame, company: str | None, contract_number: str | None
) -> DataFrame:
    """Return all staged rows for a contract, with their labels and labelling rule inputs."""
    df = staging_df.where(
        (col("empresa") == company) & (col("numero_contrato") == contract_number)
    )
    return with_labels(
        df.select(*SLICE_COLUMNS, "numero_contrato", "cedula", *RULE_INPUT_COLUMNS)
    )


def find_most_overdue_contract(staging_df: DataFrame) -> tuple[str | None, str | None]:
    """Return the company and number of the staged contract with the largest overdue amount."""
    ranked = staging_df.where(isnotnull("numero_contrato")).orderBy(
        desc_nulls_last("valor_en_mora"), "empresa", "numero_contrato"
    )
    return tuple(ranked.select("empresa", "numero_contrato").first() or (None, None))
