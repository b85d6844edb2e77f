"""Migration from a combined team dimension to separate distributor and officer dimensions.

The legacy model stored the distributor, seller and four officers in a single dimension, with a
null-safe join on all six names. Both models are built here from the same rows to verify that the
migration neither drops nor duplicates data.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    isnotnull,
    monotonically_increasing_id,
    struct,
)

from duebook.functions.keys import team_hash
from duebook.functions.labels import with_labels
from duebook.functions.money import total
from duebook.functions.ordering import LoadOrder
from duebook.model import DISTRIBUTOR, TEAM, TEAM_COLUMNS
from duebook.operators.dimensions import staged_members
from duebook.operators.lookup import Lookup, attach
from duebook.operators.star import get_staging_salt_columns
from duebook.operators.validation import filter_valid_slices, validate_slices
from duebook.session import run_concurrently
from duebook.sizing import cache_metadata
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import no_rows

COMBINED_COLUMNS = ("distribuidor", *TEAM_COLUMNS)
_GROUP_COLUMNS = ("empresa", "clasificacion")


def combined_teams(staged: DataFrame) -> DataFrame:
    """Materialize the combined dimension: ``gestor`` (a struct of the six names) and ``gestor_key``."""
    members = staged.select(*COMBINED_COLUMNS).distinct()
    surrogate_key = monotonically_increasing_id() + 1
    return materialize(
        members.select(struct("*").alias("gestor"), surrogate_key.alias("gestor_key"))
    )


def with_combined_key(staged: DataFrame, teams: DataFrame) -> DataFrame:
    """Look up ``gestor_key``. The join key is a struct, so its fields are compared null-safely."""
    rows = staged.withColumn("gestor", struct(*COMBINED_COLUMNS))
    return attach(
        rows,
        Lookup(teams, "gestor", mandatory=True),
        spread_by=get_staging_salt_columns(),
    )


def compute_combined_team_usage(staged: DataFrame) -> DataFrame:
    """Return the combined dimension with each member's contract row count and overdue amount."""
    has_contract = isnotnull("numero_contrato")
    return (
        with_combined_key(staged, combined_teams(staged))
        .groupBy(*COMBINED_COLUMNS, "gestor_key")
        .agg(
            count_if(has_contract).alias("filas"),
            total("valor_en_mora", has_contract).alias("total_mora"),
        )
    )


def compare_models(staged: DataFrame) -> DataFrame:
    """Count rows and dimension members per company and class under both the old and new models."""
    valid_rows = filter_valid_slices(staged, cache_metadata(validate_slices(staged)))

    empty_dims = {
        table: no_rows(staged.sparkSession, table) for table in (DISTRIBUTOR, TEAM)
    }
    combined_dim, split_dims = run_concurrently(
        staged.sparkSession,
        partial(combined_teams, valid_rows),
        partial(
            staged_members,
            empty_dims,
            dict.fromkeys(empty_dims, valid_rows),
            LoadOrder.by_slice(),
        ),
    )
    distributors, teams = (dim.lookup().table for dim in split_dims)
    rows = with_labels(valid_rows.where(isnotnull("numero_contrato")))
    before = _count_old_model(rows, combined_dim)
    after = _count_new_model(rows, distributors, teams)
    count_cols = [
        "filas_antes",
        "filas_despues",
        "gestores",
        "distribuidores",
        "equipos",
    ]
    return (
        before.join(after, list(_GROUP_COLUMNS), "full")
        .select(*_GROUP_COLUMNS, *count_cols)
        .fillna(0, count_cols)
    )


def _count_old_model(rows: DataFrame, combined_dim: DataFrame) -> DataFrame:
    fact = (
        with_combined_key(rows, combined_dim)
        .groupBy(*_GROUP_COLUMNS, "gestor_key")
        .count()
    )
    return (
        fact.join(combined_dim, "gestor_key")
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("count").alias("filas_antes"), count("gestor_key").alias("gestores"))
    )


def _count_new_model(
    rows: DataFrame, distributors: DataFrame, teams: DataFrame
) -> DataFrame:
    keyed_rows = attach(
        rows.withColumn(TEAM.natural_key, team_hash()),
        Lookup(distributors, DISTRIBUTOR.natural_key),
        Lookup(teams, TEAM.natural_key, mandatory=True),
        spread_by=get_staging_salt_columns(),
    )
    joined = attach(
        keyed_rows.groupBy(*_GROUP_COLUMNS, DISTRIBUTOR.key, TEAM.key).count(),
        Lookup(distributors, DISTRIBUTOR.key),
        Lookup(teams, TEAM.key, mandatory=True),
        spread_by=(DISTRIBUTOR.key, TEAM.key),
    )
    return joined.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("count").alias("filas_despues"),
        count_distinct(DISTRIBUTOR.natural_key).alias("distribuidores"),
        count_distinct(TEAM.natural_key).alias("equipos"),
    )
