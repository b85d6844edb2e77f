"""Streaming sinks that write micro-batches to the warehouse.

Spark replays a batch if the query stopped before committing it, so every sink is idempotent. The
caller sets the trigger and starts the query.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from duebook.model import Table
from duebook.sizing import broadcast_if_small
from duebook.sources.scratch import get_scratch_folder
from duebook.sources.warehouse import Warehouse

BUCKETS = 32

MergeFunction = Callable[[Warehouse, DataFrame, DataFrame], DataFrame]


def checkpoint_path(warehouse: Warehouse, stream_name: str) -> str:
    """Return the checkpoint path, kept in the warehouse as it is only valid for those tables."""
    return f"{warehouse.root}/_streams/{stream_name}"


def overwrite_each_batch(
    stream_df: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Build a writer that fully overwrites a small table with each micro-batch."""
    return _build_writer(
        stream_df,
        warehouse,
        table,
        lambda target, batch_df: target.replace(table, batch_df),
    )


def upsert_each_batch(
    updates_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    key: Sequence[str],
    merge_fn: MergeFunction = lambda warehouse, stored, batch: batch,
    buckets: int = BUCKETS,
) -> DataStreamWriter:
    """Build a writer that upserts the result of ``merge_fn(warehouse, stored, batch)`` by ``key``.

    The table is partitioned into buckets by a hash of ``key``. A micro-batch rewrites only the
    affected buckets, and stored rows are not shuffled unless its keys are too many to broadcast. A
    table in any other layout gets a one-time full rewrite.
    """
    bucketed_table, key = Table(
        table.name, {**table.types, "cubo": "string"}, ("cubo",)
    ), list(key)
    bucket_suffix = f"-of-{buckets}"
    bucket = concat(
        pmod(xxhash64(*key), lit(buckets)).cast("string"), lit(bucket_suffix)
    )

    def upsert(target: Warehouse, batch_df: DataFrame) -> None:
        with get_scratch_folder(target.spark).temporary_entry("batch") as path:
            batch_df.write.parquet(path)
            batch_df = target.spark.read.schema(batch_df.schema).parquet(path)
            if any(
                name.endswith(bucket_suffix)
                for (name,) in target.slices(bucketed_table)
            ):
                affected_buckets = batch_df.select(bucket).distinct().collect()
                stored_df = target.read_slices(bucketed_table, affected_buckets).drop(
                    "cubo"
                )
            else:
                affected_buckets, stored_df = None, target.read(table)
            keys_df = broadcast_if_small(batch_df.select(*key).distinct())
            merged_df = merge_fn(
                target, stored_df.join(keys_df, key, "left_semi"), batch_df
            )
            merged_df = merged_df.select(*table.columns, bucket.alias("cubo")).hint(
                "rebalance", "cubo"
            )
            unchanged_df = stored_df.join(keys_df, key, "left_anti").withColumn(
                "cubo", bucket
            )
            target.install(
                target.write(
                    bucketed_table,
                    unchanged_df.unionByName(merged_df),
                    affected_buckets,
                )
            )

    return _build_writer(updates_df, warehouse, table, upsert)


def _build_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    write_fn: Callable[[Warehouse, DataFrame], object],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        write_fn(Warehouse(batch_df.sparkSession, warehouse.root), batch_df)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_path(warehouse, table.name))
