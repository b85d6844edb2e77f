"""Queries for dimension upserts and surrogate key lookups on staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebook.functions.ordering import LoadOrder
from duebook.model import (
    CLIENT,
    COMPANY,
    CONTRACT,
    DEVICE,
    DISTRIBUTOR,
    FOREIGN_KEYS,
    STAGING,
    TEAM,
    Dimension,
)
from duebook.operators.numbering import get_max_key
from duebook.operators.star import with_surrogate_keys
from duebook.plans.core_load import PendingStarLoad
from duebook.plans.migration import compute_combined_team_usage, compare_models
from duebook.plans.publish import publish
from duebook.reports.calendar import CALENDAR
from duebook.reports.staging_checks import find_new_members
from duebook.sources.warehouse import Warehouse, open_tables


def upsert_client_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staging into the client dimension. The latest load overwrites every attribute."""
    return _merge_and_read_dimensions(spark, folder, CLIENT)[0]


def upsert_device_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staging into the device dimension. The latest load overwrites brand and model."""
    return _merge_and_read_dimensions(spark, folder, DEVICE)[0]


def upsert_contract_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staging into the contract dimension. Only group and device state are updated."""
    return _merge_and_read_dimensions(spark, folder, CONTRACT)[0]


def insert_officer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new teams from staging into the officer dimension."""
    return _merge_and_read_dimensions(spark, folder, TEAM)[0]


def insert_company_distributor_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new names from staging into the company and distributor dimensions; return their union."""

    def select_members(members: DataFrame, dimension: Dimension) -> DataFrame:
        return members.select(
            lit(dimension.name).alias("tabla"),
            col(dimension.natural_key).alias("nombre"),
            col(dimension.key).alias("clave"),
            "nuevo",
        )

    companies, distributors = _merge_and_read_dimensions(
        spark, folder, COMPANY, DISTRIBUTOR
    )
    return select_members(companies, COMPANY).unionByName(
        select_members(distributors, DISTRIBUTOR)
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign increasing surrogate keys to new clients, devices and contracts in order of first load."""
    tables = open_tables(spark, folder)
    return find_new_members(tables.read(STAGING), tables)


def star_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the six surrogate keys for each staged row in the existing dimensions."""
    tables = open_tables(spark, folder)
    keyed_rows = with_surrogate_keys(tables.read(STAGING), tables)
    return keyed_rows.select("fecha_carga", *FOREIGN_KEYS, "numero_contrato", "imei")


def combined_team_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the legacy combined dimension of distributor, seller and officers, with usage metrics."""
    return compute_combined_team_usage(open_tables(spark, folder).read(STAGING))


def model_migration_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the class distribution under the combined dimension and the two that replace it."""
    return compare_models(open_tables(spark, folder).read(STAGING))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the date dimension covering the snapshot history."""
    return publish(Warehouse.trial(spark, folder), CALENDAR)[0]


def _merge_and_read_dimensions(
    spark: SparkSession, folder: str, *dimensions: Dimension
) -> list[DataFrame]:
    """Merge all staged rows into the dimensions and read them back with new members flagged."""
    warehouse = Warehouse.trial(spark, folder)
    max_keys = {dim: get_max_key(warehouse.read(dim), dim.key) for dim in dimensions}
    sources = dict.fromkeys(dimensions, warehouse.read(STAGING))
    warehouse.install(
        *PendingStarLoad(warehouse, sources, LoadOrder.by_slice()).dimensions.values()
    )
    return [
        warehouse.read(dim)
        .select(dim.natural_key, dim.key, *dim.attributes)
        .withColumn("nuevo", col(dim.key) > max_keys[dim])
        for dim in dimensions
    ]
