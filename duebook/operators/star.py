"""Star schema operations: surrogate key lookups and fact-to-dimension joins."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, spark_partition_id

from duebook.functions.keys import team_hash
from duebook.functions.labels import with_labels
from duebook.model import (
    COMPANY,
    DIMENSIONS,
    FACT,
    SLICE_COLUMNS,
    TEAM,
    Dimension,
    Table,
)
from duebook.operators.lookup import Lookup, attach, split_for_broadcast
from duebook.operators.slices import in_slices
from duebook.sources.warehouse import TableSource, open_tables

ROW_ID_COLUMNS = ("numero_contrato", "fecha_carga")

ColumnsByDimension = Mapping[Dimension, Sequence[Column | str]]


def get_staging_salt_columns() -> list[Column | str]:
    """Return the salt columns for staged rows, which unlike fact rows may contain duplicates.

    Heavily duplicated rows span many partitions, and the partition ID is stable on task retries.
    """
    return [*ROW_ID_COLUMNS, spark_partition_id()]


def with_surrogate_keys(staged_df: DataFrame, tables: TableSource) -> DataFrame:
    """Add the six surrogate keys to staged rows.

    Rows with no matching company or contract are dropped; the other keys may be null.
    """
    lookups = []
    for dimension in DIMENSIONS:
        # Storage does not enforce unique natural keys, so deduplicate to prevent join fan-out.
        dim_df = tables.read(dimension).select(dimension.key, dimension.natural_key)
        keys_df = dim_df.groupBy(dimension.natural_key).agg(
            F.min(dimension.key).alias(dimension.key)
        )
        lookups.append(
            Lookup(keys_df, dimension.natural_key, dimension.mandatory, sized_by=dim_df)
        )
    return attach(
        _prepare_contract_rows(staged_df),
        *lookups,
        spread_by=get_staging_salt_columns()
    )


def build_fact_rows(staged_df: DataFrame, key_lookups: Sequence[Lookup]) -> DataFrame:
    """Build labelled fact rows from staged rows, resolving surrogate keys with ``key_lookups``."""
    keyed_df = attach(
        _prepare_contract_rows(staged_df),
        *key_lookups,
        spread_by=get_staging_salt_columns(),
        regroup_by=SLICE_COLUMNS
    )
    return with_labels(keyed_df).selectExpr(*FACT.columns)


def _prepare_contract_rows(staged_df: DataFrame) -> DataFrame:
    return staged_df.where(isnotnull("numero_contrato")).withColumn(
        TEAM.natural_key, team_hash()
    )


@dataclass(frozen=True)
class _InMemoryTables:
    tables: Mapping[Table, DataFrame]

    def holds(self, table: Table) -> bool:
        return table in self.tables

    def read(self, table: Table) -> DataFrame:
        return self.tables[table]


@dataclass(frozen=True)
class Star:
    """The labelled fact table, or a subset of it, with the dimensions it references.

    ``join`` is the function from ``operators.lookup`` used to join fact rows to the dimensions.
    """

    fact: DataFrame
    tables: TableSource
    join: Callable[..., DataFrame] = partial(attach, spread_by=ROW_ID_COLUMNS)

    @classmethod
    def of(cls, tables: TableSource) -> "Star":
        """Create a ``Star`` over the full fact table."""
        return cls(tables.read(FACT), tables)

    def with_fact(self, fact_df: DataFrame) -> "Star":
        """Return a copy with the given fact rows and the same dimensions."""
        return replace(self, fact=fact_df)

    def where(self, condition: Column) -> "Star":
        """Filter the fact rows by ``condition``."""
        return self.with_fact(self.fact.where(condition))

    def rows(self, columns: ColumnsByDimension | None = None) -> DataFrame:
        """Return the fact rows joined with ``empresa`` and the requested dimension columns.

        Rows with no matching company are dropped, as are rows with no matching contract if the
        contract dimension is requested. The other dimensions are left-joined.
        """
        return self.join(self.fact, *self._lookups(columns or {}).values())

    def in_parts(
        self, columns: Mapping[Dimension, Sequence[str]], into: str
    ) -> list["Star"]:
        """Split the fact rows into chunks, each a ``Star`` with only these dimension ``columns``.

        Processing them sequentially avoids shuffling a long history; see ``split_for_broadcast``.
        """
        lookups = self._lookups(columns)
        return [
            replace(
                self,
                fact=fact_df,
                tables=_InMemoryTables(dict(zip(lookups, dim_dfs, strict=True))),
            )
            for fact_df, dim_dfs in split_for_broadcast(
                self.fact, *lookups.values(), into=into
            )
        ]

    def last_day(self) -> date | None:
        """Return the latest report date across companies, or ``None`` if there are no fact rows."""
        return self.fact.agg(F.max("fecha_carga")).first()[0]

    def in_slices(self, slices_df: DataFrame) -> "Star":
        """Filter to the slices identified by ``fecha_carga`` and ``empresa_key``."""
        return self.with_fact(in_slices(self.fact, slices_df))

    def in_named_slices(self, slices_df: DataFrame) -> "Star":
        """Filter to the slices identified by ``fecha_carga`` and ``empresa``."""
        keyed_df = slices_df.join(self.tables.read(COMPANY), "empresa")
        return self.in_slices(keyed_df.select(*FACT.slice_by))

    def last_slices(self, *periods: Column) -> DataFrame:
        """Return each company's latest slice, overall or within each of the given periods."""
        latest_date = F.max("fecha_carga").alias("fecha_carga")
        return (
            self.fact.groupBy(COMPANY.key, *periods)
            .agg(latest_date)
            .select(*FACT.slice_by)
        )

    def current(self) -> "Star":
        """Return the current portfolio: the latest snapshot for each company."""
        return self.in_slices(self.last_slices())

    def _lookups(self, columns: ColumnsByDimension) -> dict[Dimension, Lookup]:
        return {
            dim: Lookup(
                self.tables.read(dim).select(dim.key, *dim_cols), dim.key, dim.mandatory
            )
            for dim, dim_cols in {COMPANY: ["empresa"], **columns}.items()
        }


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the full star schema of the warehouse or export at ``path``."""
    return Star.of(open_tables(spark, path))
