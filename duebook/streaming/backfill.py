"""Backfill the warehouse by running streaming jobs over existing rows or files."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from duebook.plans.replay import load_delivered_files
from duebook.sizing import (
    SHUFFLE_PARTITIONS_SETTING,
    estimate_bytes,
    get_shuffle_partitions,
)
from duebook.sources.deliveries import DeliveryInboxes, with_delivery_ids
from duebook.sources.folders import Folder
from duebook.sources.inbox import list_inbox_files, move_file
from duebook.sources.scratch import get_scratch_folder
from duebook.sources.warehouse import Warehouse
from duebook.streaming.loads import run_until_idle, build_load_writer

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

_INPUT_BYTES_PER_PARTITION = 128 << 20


def backfill(
    df: DataFrame, job: StreamingJob, warehouse: Warehouse, batches: int = 3
) -> Warehouse:
    """Stream ``df`` through ``job`` in micro-batches and return the updated warehouse.

    Rows are assigned to batches by hash, so each batch mixes all dates. The query stops after every
    batch and resumes from its checkpoint, as it would under a scheduler. Empty input produces one
    empty batch, so the job still writes its table.
    """
    spark = df.sparkSession
    with get_scratch_folder(spark).temporary_entry("backfill") as root:
        pending_dir = f"{root}/waiting"
        landing_dir = f"{root}/landing"
        batch_id = pmod(xxhash64(*df.columns), lit(batches))
        df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(pending_dir)
        batch_dirs = [
            name
            for name in Folder(spark, pending_dir).names()
            if name.startswith("batch=")
        ]
        if not batch_dirs:
            batch_dirs = ["batch=0"]
            df.write.parquet(f"{pending_dir}/batch=0")
        reader = _create_sized_session(df).readStream.schema(df.schema)
        for name in batch_dirs:
            Folder(spark, root).move(f"waiting/{name}", f"landing/{name}")
            writer = job(
                reader.parquet(landing_dir, recursiveFileLookup=True), warehouse
            )
            writer.trigger(availableNow=True).start().awaitTermination()
    return Warehouse(spark, warehouse.root)


def backfill_files(
    deliveries: DeliveryInboxes, warehouse: Warehouse, batches: int = 3
) -> DataFrame:
    """Stream delivered files into the warehouse in load order and return the load reports.

    The query is stopped after its first batch. The remaining files arrive while it is down, and it
    then resumes from its checkpoint.
    """
    root = deliveries.root
    inboxes = deliveries.inboxes
    files = list_inbox_files(inboxes)
    if not files:
        return load_delivered_files(warehouse, deliveries)
    batch_size = math.ceil(len(files) / batches)
    deferred = {
        file.uri: f"{root}/held/{index}"
        for index, file in enumerate(files[batch_size:])
    }
    reports: list[DataFrame] = []
    writer = build_load_writer(
        warehouse, inboxes, f"{root}/processed", batch_size, reports.append
    )
    for uri, temp_uri in deferred.items():
        move_file(uri, temp_uri)
    run_until_idle(writer)
    for uri, temp_uri in deferred.items():
        move_file(temp_uri, uri)
    run_until_idle(writer)
    return with_delivery_ids(reduce(DataFrame.unionByName, reports))


def _create_sized_session(df: DataFrame) -> SparkSession:
    """Clone the session with shuffle partitions sized for ``df``.

    The state store fixes the partition count, so it has to be capped before the query starts.
    """
    session = df.sparkSession.newSession()
    for name, value in (
        df.sparkSession.conf.getAll.items() - session.conf.getAll.items()
    ):
        session.conf.set(name, value)
    partitions_by_size = estimate_bytes(df) // _INPUT_BYTES_PER_PARTITION
    num_partitions = max(session.sparkContext.defaultParallelism, partitions_by_size)
    session.conf.set(
        SHUFFLE_PARTITIONS_SETTING, min(num_partitions, get_shuffle_partitions(df))
    )
    return session
