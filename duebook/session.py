"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # One load overflows the default codegen cache, so every load would recompile its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state with one row per contract does not fit in the executor heap.
    f"{_STATE_STORE}.providerClass": _ROCKSDB,
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "duebook") -> SparkSession.Builder:
    """Return a builder configured with ``SESSION_SETTINGS``, none of which affect results.

    Master, memory and shuffle partitions are left to the deployment.
    """
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark``, using ``defaults`` for unset keys.

    ``spark`` itself is not modified, since other jobs may be running in it.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so small jobs can use cores that large ones leave idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
