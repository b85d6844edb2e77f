"""Load staging into the star schema: validate slices, merge dimensions, overwrite fact slices."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from duebook.functions.days import date_filter
from duebook.functions.ordering import LoadOrder
from duebook.model import COMPANY, DIMENSIONS, FACT, SLICE_COLUMNS, STAGING, Dimension
from duebook.operators.dimensions import DimensionMembers, staged_members
from duebook.operators.star import build_fact_rows
from duebook.operators.validation import (
    ERROR_MESSAGES,
    filter_valid_slices,
    validate_slices,
)
from duebook.session import run_concurrently
from duebook.sizing import cache_metadata
from duebook.sources.warehouse import PendingWrite, Warehouse, no_rows

log = logging.getLogger(__name__)


def load_staged(
    warehouse: Warehouse, company: str | None = None, day: date | None = None
) -> DataFrame:
    """Load staged slices into the star schema, optionally filtered by ``company`` or ``day``.

    Slices are ordered by day and company. A slice with a duplicate contract or an invalid sale date
    is rejected entirely. The dimension and fact tables are committed together. Returns one row per
    slice with its row count (``registros``) and rejection reason (``fallo``).
    """
    staged_df = warehouse.read(STAGING)
    if company is not None:
        staged_df = staged_df.where(col("empresa") == company)
    if day is not None:
        staged_df = staged_df.where(date_filter([day]))

    validation_df = _validate_staging(staged_df)
    valid_slices_df = validation_df.where(isnull("fallo")).select(*SLICE_COLUMNS)
    if slices := valid_slices_df.collect():
        valid_df = filter_valid_slices(staged_df, validation_df)
        sources = dict.fromkeys(DIMENSIONS, valid_df) | {COMPANY: valid_slices_df}
        star_load = PendingStarLoad(warehouse, sources, LoadOrder.by_slice())
        warehouse.install(
            *star_load.dimensions.values(), star_load.write_fact(valid_df, slices)
        )
    return validation_df


def rebuild_star(warehouse: Warehouse) -> DataFrame:
    """Rebuild the star schema from staging alone; return validation results like ``load_staged``."""
    staged_df = warehouse.read(STAGING)
    validation_df = _validate_staging(staged_df)
    valid_df = filter_valid_slices(staged_df, validation_df)
    sources = dict.fromkeys(DIMENSIONS, valid_df)
    star_load = PendingStarLoad(
        warehouse, sources, LoadOrder.by_slice(), from_empty=True
    )
    warehouse.install(*star_load.dimensions.values(), star_load.write_fact(valid_df))
    return validation_df


class PendingStarLoad:
    """A load whose ``dimensions`` are merged with ``sources`` and written, but not committed."""

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Mapping[Dimension, DataFrame],
        order: LoadOrder,
        from_empty: bool = False,
    ):
        read_table = partial(no_rows, warehouse.spark) if from_empty else warehouse.read
        existing_dfs = {dimension: read_table(dimension) for dimension in sources}

        def write_dimension(members: DimensionMembers) -> PendingWrite:
            dimension = members.dimension
            return warehouse.write(
                dimension, members.merged_into(existing_dfs[dimension])
            )

        self._warehouse = warehouse
        self._members = staged_members(
            existing_dfs, sources, order, warehouse.new_draft()
        )
        pending_writes = run_concurrently(
            warehouse.spark,
            *(partial(write_dimension, members) for members in self._members),
        )
        self.dimensions = {pending.table: pending for pending in pending_writes}

    def write_fact(
        self,
        staged_df: DataFrame,
        slices: Collection[Sequence[date | str]] | None = None,
    ) -> PendingWrite:
        """Write the fact rows that replace ``slices`` (day, company name) or the whole table."""
        fact_df = build_fact_rows(
            staged_df, [members.lookup() for members in self._members]
        )
        if slices is None:
            return self._warehouse.write(FACT, fact_df)
        companies = self._warehouse.read_draft(self.dimensions[COMPANY]).collect()
        slice_keys = [
            (day, key)
            for day, name in slices
            for key, dim_name in companies
            if dim_name == name
        ]
        return self._warehouse.write(FACT, fact_df, slice_keys)


def _validate_staging(staged_df: DataFrame) -> DataFrame:
    validation_df = cache_metadata(validate_slices(staged_df))
    for day, company, error_type in (
        validation_df.select(*SLICE_COLUMNS, "fallo").dropna().collect()
    ):
        log.warning("%s %s refused: %s", company, day, ERROR_MESSAGES[error_type])
    return validation_df
