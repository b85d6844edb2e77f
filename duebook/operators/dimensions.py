"""Upsert staged rows into the dimension tables.

Any number of slices can be merged at once, with the same result as merging them sequentially.
Overwritten attributes take their value from a member's last slice and all others from its first,
so one aggregation per member replaces a loop over slices. All dimensions share a single shuffle,
to which existing members contribute only their keys.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from duebook.functions.keys import team_hash
from duebook.functions.ordering import LoadOrder, nulls_last
from duebook.functions.parsing import sale_date
from duebook.model import CONTRACT, TEAM, Dimension
from duebook.operators.lookup import Lookup
from duebook.operators.numbering import (
    get_or_assign_key,
    collect_block_stats,
    unkeyed_first,
)
from duebook.sizing import broadcast_if_small

# Per-member memory overhead, excluding string data.
_MEMBER_BYTES = 128
_SIZE_COLUMNS = ("key_bytes", "attribute_bytes")


@dataclass(frozen=True)
class DimensionMembers:
    """The distinct dimension members referenced by staged rows, and their in-memory size.

    ``rows`` contains the surrogate and natural keys, ``is_new``, and the attributes to insert.
    """

    dimension: Dimension
    rows: DataFrame
    key_bytes: int
    attribute_bytes: int

    def lookup(self) -> Lookup:
        """Build the natural key to surrogate key lookup for the staged rows."""
        dimension = self.dimension
        keys = self.rows.select(dimension.natural_key, dimension.key)
        return Lookup(
            keys, dimension.natural_key, dimension.mandatory, sized_by=self.key_bytes
        )

    def merged_into(self, stored: DataFrame) -> DataFrame:
        """Return the full dimension after an idempotent upsert of these members into ``stored``."""
        dimension = self.dimension
        overwritten = self.dimension.overwritten
        if overwritten:
            existing = self.rows.where("NOT is_new")
            updates = existing.select(
                dimension.natural_key, struct(*overwritten).alias("change")
            )
            updates = broadcast_if_small(updates, self.key_bytes + self.attribute_bytes)
            # Nulls must overwrite existing values, so check for a match instead of using coalesce.
            values = {
                c: expr(f"if(change IS NULL, {c}, change.{c})") for c in overwritten
            }
            stored = stored.join(updates, dimension.natural_key, "left").withColumns(
                values
            )
        inserts = self.rows.where("is_new")
        return stored.selectExpr(*dimension.columns).union(
            inserts.selectExpr(*dimension.columns)
        )


def select_dimension_rows(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return staged rows that have a natural key, with columns in the dimension's stored format."""
    if dimension is TEAM:
        return staged.withColumn(TEAM.natural_key, team_hash())
    if dimension is CONTRACT:
        staged = staged.withColumn("fecha_venta", sale_date(col("fecha_venta")))
    return staged.where(isnotnull(dimension.natural_key))


def build_ranking_struct(
    dimension: Dimension, slice_order: Column, *extra_cols: str
) -> Column:
    """Build a struct of the attributes and ``extra_cols`` whose minimum selects a member's row."""
    tie_breakers = nulls_last([*dimension.tie_break, *dimension.attributes])
    return struct(slice_order.alias("position"), *tie_breakers, *extra_cols)


def staged_members(
    stored: Mapping[Dimension, DataFrame],
    staged: Mapping[Dimension, DataFrame],
    order: LoadOrder,
    into: str | None = None,
) -> list[DimensionMembers]:
    """Deduplicate each dimension's ``staged`` members as if the slices were loaded in ``order``.

    Existing members keep their surrogate key (the smallest, if there are several). New members are
    numbered after the existing keys. All members are materialised in a new directory, ``into``, so
    the assigned keys stay stable.
    """
    members = unkeyed_first(
        _merge_members(stored, staged, order), "key", "of", into=into
    )
    size_aggs = {
        name: F.sum(expr(f"if(is_staged, {name}, 0)")) for name in _SIZE_COLUMNS
    }
    block_stats = collect_block_stats(members, "key", "of", **size_aggs)

    def select_members(dimension: Dimension) -> DimensionMembers:
        stats = [block for block in block_stats if block.of == dimension.name]
        df = members.where(f"of = '{dimension.name}' AND is_staged").select(
            get_or_assign_key("key", stats).alias(dimension.key),
            col("member").alias(dimension.natural_key),
            isnull("key").alias("is_new"),
            *(
                col(f"{dimension.name}_{name}").alias(name)
                for name in dimension.attributes
            ),
        )
        return DimensionMembers(
            dimension,
            df,
            **{name: sum(block[name] for block in stats) for name in _SIZE_COLUMNS},
        )

    return [select_members(dimension) for dimension in staged]


def merge_dimension(
    stored: DataFrame, staged: DataFrame, dimension: Dimension, order: LoadOrder
) -> DataFrame:
    """Return a single dimension after upserting the staged slices in ``order``."""
    (members,) = staged_members({dimension: stored}, {dimension: staged}, order)
    return members.merged_into(stored)


def _merge_members(
    stored: Mapping[Dimension, DataFrame],
    staged: Mapping[Dimension, DataFrame],
    order: LoadOrder,
) -> DataFrame:
    """Aggregate stored and staged rows by dimension (``of``) and natural key (``member``).

    ``key`` is the existing surrogate key, if any. Sort keys are dropped and sizes are computed
    here, so only flat columns are written and summing ``_SIZE_COLUMNS`` reads no string data.
    """
    source_dfs, ranking_cols, attributes = [], [], {}
    for dimension, df in staged.items():
        id_cols = lit(dimension.name).alias("of"), col(dimension.natural_key).alias(
            "member"
        )
        precedence, prefix = _get_attribute_precedence(dimension), dimension.name
        rankings = {
            f"{prefix}_{policy}": build_ranking_struct(
                dimension, getattr(order, f"{policy}_first")
            )
            for policy in sorted(set(precedence.values()))
        }
        ranked_df = select_dimension_rows(df, dimension).withColumns(
            {"is_staged": lit(True), **rankings}
        )
        source_dfs.append(ranked_df.select(*id_cols, "is_staged", *rankings))
        source_dfs.append(
            stored[dimension].select(*id_cols, col(dimension.key).alias("key"))
        )
        ranking_cols.extend(rankings)
        attributes |= {
            f"{prefix}_{name}": f"{prefix}_{policy}.{name}"
            for name, policy in precedence.items()
        }

    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), source_dfs
    )
    min_aggs = (F.min(name).alias(name) for name in ("key", "is_staged", *ranking_cols))
    members = combined_df.groupBy("of", "member").agg(*min_aggs)
    lengths = (
        f"zeroifnull(octet_length(string({value})))" for value in attributes.values()
    )
    return members.selectExpr(
        *("of", "member", "key", "is_staged"),
        *(f"{value} AS {name}" for name, value in attributes.items()),
        f"{_MEMBER_BYTES} + octet_length(member) AS key_bytes",
        f"{' + '.join(['0L', *lengths])} AS attribute_bytes",
    )


def _get_attribute_precedence(dimension: Dimension) -> dict[str, str]:
    """Map each attribute to the slice that supplies its value: ``newest`` or ``oldest``."""
    return {
        c: "newest" if c in dimension.overwritten else "oldest"
        for c in dimension.attributes
    }
