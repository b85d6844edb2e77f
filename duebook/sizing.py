"""Size-based decisions on when to broadcast, repartition or collect a DataFrame."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull
from pyspark.sql.types import DateType, IntegralType, StructType

from duebook.sources.scratch import materialize

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_BYTES_SETTING = "spark.duebook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
MAX_PINNED_ROWS = 200_000

# Below this size, neither measuring nor repartitioning is worth a job. Spark's own auto-broadcast
# threshold is ten times larger.
_TINY_BYTES = 1 << 20
_FILE_BYTES = 128 << 20


def estimate_bytes(rows: DataFrame) -> int:
    """Return Spark's estimate from input file sizes. It overestimates after joins and filters."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's maximum in-memory size for a broadcast table, in bytes."""
    threshold = rows.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return max(int(threshold), 1)


def estimate_broadcast_chunks(rows: DataFrame, at_most: int = 1) -> float:
    """Estimate how many chunks of ``rows`` are needed for each to fit the broadcast threshold.

    Parquet can compress data 50x, so the in-memory size is measured with a scan. The scan is
    skipped if the files are tiny, or already too large for ``at_most`` chunks.
    """
    threshold = get_broadcast_threshold(rows)
    size = estimate_bytes(rows)
    if _TINY_BYTES < size <= threshold * at_most:
        size = _measure_bytes(rows)
    return size / threshold


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the in-memory size of ``rows`` is within ``spark.duebook.broadcastBytes``."""
    return estimate_broadcast_chunks(rows) <= 1


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the threshold; otherwise the join shuffles.

    Pass a known in-memory ``size`` to skip measuring it.
    """
    can_broadcast = (
        fits_broadcast(rows) if size is None else size <= get_broadcast_threshold(rows)
    )
    return broadcast(rows) if can_broadcast else rows


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores if the data could fit in one Parquet row group.

    A single task would read it, which is a bottleneck for expensive per-row work. Larger tables
    are already split by the scan and are returned unchanged, as are tiny ones.
    """
    if _TINY_BYTES < estimate_bytes(rows) <= _FILE_BYTES:
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)
    return rows


def join_per_file(files: DataFrame, file_results: DataFrame, key: str) -> DataFrame:
    """Left-join two tables of one row per file in a single partition, avoiding an extra job."""
    return files.coalesce(1).join(file_results.coalesce(1).hint("merge"), key, "left")


def cache_metadata(rows: DataFrame) -> DataFrame:
    """Compute metadata rows (one per file or slice) once and cache them for reuse.

    Up to ``MAX_PINNED_ROWS`` are collected into a local relation, which needs no further Spark
    jobs and has an exact size. Larger results are materialized in the scratch folder instead.
    """
    table = rows.limit(MAX_PINNED_ROWS + 1).toArrow()
    if table.num_rows > MAX_PINNED_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(table, rows.schema)


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a local relation from metadata rows, using Arrow to avoid a Python job per use."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _measure_bytes(rows: DataFrame) -> int:
    """Sum 16 bytes per row and per field, plus the string length of each variable-width value."""
    variable_cols = (
        f.name
        for f in rows.schema
        if not isinstance(f.dataType, IntegralType | DateType)
    )
    lengths = (
        zeroifnull(octet_length(col(name).cast("string"))) for name in variable_cols
    )
    row_bytes = sum(lengths, lit(16 * (len(rows.columns) + 1)))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0
