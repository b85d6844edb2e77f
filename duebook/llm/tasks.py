"""Helpers for running this package's code in Spark tasks on bounded-size Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.arrays import run_starts
from duebook.sources.scratch import get_scratch_folder

# Input bytes a task processes per batch. Its working arrays use about 30 times as much memory.
BATCH_BYTES = 4 << 20
# Sort key that orders rows with a null ``doc_id`` last.
NULL_ID_SENTINEL = (1 << 63) - 1

Columns = dict[str, object]


def ship_package(spark: SparkSession) -> None:
    """Make the library importable in tasks, whether or not the executors have it installed."""
    if not (shipped := _get_shipped_packages(spark.sparkContext)):
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        shipped.append(
            get_scratch_folder(spark).session_file(
                f"{package_dir.name}.zip", archive.getvalue()
            )
        )
        spark.sparkContext.addPyFile(shipped[0])


@cache
def _get_shipped_packages(context: SparkContext) -> list[str]:
    return []


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of ``rows``, producing any number of rows with ``schema``."""
    return _map_in_arrow(
        rows, partial(_split_oversized_batches, size=batch_bytes), func, schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but each batch contains complete groups, sorted by ``key``.

    Intended for bounded-size groups that are too small to justify one call per group.
    """
    partitioned_df = rows.repartition(key).sortWithinPartitions(key)
    return _map_in_arrow(
        partitioned_df,
        partial(_rebatch_by_group, key=key, size=batch_bytes),
        func,
        schema,
    )


def _map_in_arrow(
    rows: DataFrame, rebatch: Callable, func: Callable, schema: StructType | str
) -> DataFrame:
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield from pa.table(func(batch), arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def _split_oversized_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > size and len(batch) > 1:
            yield from _split_oversized_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], size
            )
        elif len(batch):
            yield batch


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in _split_oversized_batches(batches, size // 4):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        can_flush = buffer and (
            last_group_start or buffer[-1][key][-1] != batch[key][0]
        )
        if can_flush and buffered_bytes + batch.nbytes >= size:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
            buffered_bytes = 0
            batch = batch[last_group_start:]
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


class PassthroughColumns:
    """Aliases input columns so that they pass through an operator without name collisions."""

    def __init__(self, rows: DataFrame):
        self._names = {
            f"_carried{index}": name for index, name in enumerate(rows.columns)
        }
        self.rows = rows.toDF(*self._names)

    def alias(self, name: str) -> str:
        """Return the alias in ``rows`` of the input column ``name``."""
        for alias, original_name in self._names.items():
            if original_name.lower() == name.lower():
                return alias
        raise ValueError(f"the rows have no column {name}")

    def all_but(self, names: Sequence[str]) -> list[str]:
        """Return the aliases of all columns except those in ``names``."""
        return [
            alias
            for alias, original_name in self._names.items()
            if original_name.lower() not in names
        ]

    def restore(self, rows: DataFrame) -> DataFrame:
        """Restore the original names of the passthrough columns in ``rows``."""
        return rows.toDF(*(self._names.get(name, name) for name in rows.columns))


def with_computed_columns(
    rows: DataFrame,
    source_col: str,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns defined by ``ddl``, computed in batches from ``source_col``."""
    passthrough = PassthroughColumns(rows)
    added_schema = StructType.fromDDL(ddl)
    source_alias = passthrough.alias(source_col)
    passthrough_cols = passthrough.all_but(added_schema.names)
    schema = StructType(
        [*(passthrough.rows.schema[name] for name in passthrough_cols), *added_schema]
    )

    def add_columns(batch: pa.RecordBatch) -> Columns:
        return {name: batch[name] for name in passthrough_cols} | func(
            batch[source_alias]
        )

    return passthrough.restore(
        map_batches(passthrough.rows, add_columns, schema, batch_bytes)
    )


def dedup_priority(id_col: str = "doc_id") -> Column:
    """Return the deduplication sort key: the smallest id keeps shared content, nulls sort last."""
    return coalesce(col(id_col).cast("long"), lit(NULL_ID_SENTINEL))
