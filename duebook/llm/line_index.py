"""Index of previously seen line hashes, stored as LSM-style tiered sorted runs.

Each batch adds one run: a Parquet table bucketed and sorted by ``key``. A new batch is shuffled
into the same buckets and sort-merge joined with each run, so lookups never shuffle stored data.
Once a level has ``fanout`` runs, they are compacted into one run at the next level. This keeps both
the run count and write amplification logarithmic in the number of batches.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duebook.sizing import SHUFFLE_PARTITIONS_SETTING
from duebook.sources.folders import Folder

_ENTRY_SCHEMA = "key binary, doc_id long, batch long"
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)")


@dataclass(frozen=True)
class Run:
    """A sorted run of the entries added by batches ``first`` through ``last``."""

    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"batches-{self.first:08}-{self.last:08}-buckets-{self.buckets}"


class LineIndex:
    """Manages the runs stored under ``path``. Defaults to one bucket per shuffle partition.

    A run is committed under its final name only once fully written, so an interrupted job can be
    resumed by rerunning it. Runs replaced by compaction are deleted if this instance wrote them;
    ``superseded`` lists those left by earlier jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 4,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("a compaction must merge at least two runs")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fanout = fanout
        self._buckets = buckets or int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        active_runs = []
        for run in self._stored():
            if not active_runs or run.last > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def superseded(self) -> list[str]:
        """Return the paths of runs that compaction has replaced."""
        active_runs = self.runs()
        return [
            f"{self._folder.uri}/{run.name}"
            for run in self._stored()
            if run not in active_runs
        ]

    def entries(self) -> DataFrame:
        """Return one row per ``key``, with the ``batch`` and ``doc_id`` that first added it."""
        empty_df = self._spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
        return reduce(DataFrame.union, map(self._read, self.runs()), empty_df)

    def add(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Insert unseen keys from ``lines_df`` (``key``, ``doc_id``) and return the new entries.

        Batch ids start at 0. The call is idempotent: replaying a batch returns its original result.
        Consume the result before adding the next batch, as compaction may replace its files.
        """
        runs = self.runs()
        for run in runs:
            if run.first <= batch_id <= run.last:
                return self._read(run).where(col("batch") == batch_id)
        if batch_id != (expected_id := runs[-1].last + 1 if runs else 0):
            raise ValueError(
                f"batch {expected_id} has to be added before batch {batch_id}"
            )

        runs = self._compacted(runs)
        buckets = runs[0].buckets if runs else self._buckets
        new_df = (
            lines_df.groupBy("key")
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(buckets, "key")
        )
        for run in runs:
            new_df = new_df.join(
                self._read(run).select("key").hint("merge"), "key", "left_anti"
            )
        run = Run(batch_id, batch_id, buckets)
        self._write(new_df.withColumn("batch", lit(batch_id).cast("long")), run)
        return self._read(run)

    def _compacted(self, runs: list[Run]) -> list[Run]:
        level_runs = runs[-self._fanout :]
        if (
            len(level_runs) < self._fanout
            or len({run.last - run.first for run in level_runs}) > 1
        ):
            return runs
        merged_run = Run(
            level_runs[0].first, level_runs[-1].last, level_runs[0].buckets
        )
        entries_df = reduce(DataFrame.union, map(self._read, level_runs))
        self._write(entries_df.repartition(merged_run.buckets, "key"), merged_run)
        for run in level_runs:
            self._folder.discard(run.name)
        return self._compacted([*runs[: -self._fanout], merged_run])

    def _stored(self) -> list[Run]:
        matches = filter(None, map(_RUN_NAME_PATTERN.fullmatch, self._folder.names()))
        runs = (Run(*map(int, match.groups())) for match in matches)
        return sorted(runs, key=lambda run: (run.first, -run.last))

    def _write(self, entries_df: DataFrame, run: Run) -> None:
        with self._folder.drafted(
            run.name
        ) as staging_path, self._table_name() as table:
            writer = entries_df.write.bucketBy(run.buckets, "key").sortBy("key")
            writer.saveAsTable(table, "parquet", path=staging_path)

    def _read(self, run: Run) -> DataFrame:
        location = f"{self._folder.uri}/{run.name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (key) "
                f"SORTED BY (key) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping an external table leaves its
        files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
