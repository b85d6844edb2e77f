"""Warehouse tables, stored as plain Parquet directories that any tool can read.

``<root>/<table>`` contains only the current rows, with one subdirectory per partition. New data is
written to ``_drafts`` and committed one directory at a time; replaced data is moved to
``_retired``. A commit manifest is written first, so the next job can finish the moves after a crash.
"""

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.days import slice_filter
from duebook.functions.labels import with_labels
from duebook.model import DIMENSIONS, FACT, LEDGER, RUN_LOG, STAGING, Table
from duebook.session import run_concurrently
from duebook.sources.folders import Folder
from duebook.sources.scratch import get_scratch_folder

_MARKER = "_warehouse.json"
_MOVES = "_moves.json"
_DRAFTS = "_drafts"
_RETIRED = "_retired"
# Marks a trial table that was fully overwritten and no longer inherits rows from the origin.
_UNPARTITIONED = "_whole"
# Spark's partition directory naming: the escaped characters and the name for null or empty values.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableSource(Protocol):
    """Interface for reading tables."""

    def holds(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...


class IncompleteCommitError(RuntimeError):
    """Raised when a warehouse commit is in progress or was interrupted."""


@dataclass(frozen=True)
class Export:
    """A read-only directory with one ``<table>.parquet`` per table, such as a database dump."""

    spark: SparkSession
    folder: str

    def holds(self, table: Table) -> bool:
        """Return whether the export contains the table."""
        return Folder(self.spark, self.folder).has(f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        """Read a table. The fact table's labels are derived, because exports omit them."""
        df = self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )
        return with_labels(df) if table is FACT else df


@dataclass(frozen=True)
class PendingWrite:
    """Uncommitted data in a table's layout. ``moves`` maps draft paths to their target paths."""

    table: Table
    folder: str
    moves: dict[str, str]


class WarehouseReader:
    """Read-only access to the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri

    def exists(self) -> bool:
        """Return whether a warehouse has been initialized at this root."""
        return self._folder.has(_MARKER)

    def is_settled(self) -> bool:
        """Return True if there is no unfinished commit."""
        return not self._folder.has(_MOVES)

    def location(self, table: Table) -> str:
        """Return the table's directory, which is stable across writes."""
        return f"{self.root}/{table.name}"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this warehouse or, for a trial, in its origin."""
        return self._folder.has(table.name) or self._inherits(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table (empty if never written). Consume the result before overwriting it."""
        dfs = (
            [self._rows(table, self.location(table))]
            if self._folder.has(table.name)
            else []
        )
        if self._inherits(table):
            dfs.append(self._origin.read(table))
            if overwritten := self.slices(table):
                dfs[-1] = dfs[-1].where(~slice_filter(table.slice_by, overwritten))
        return reduce(DataFrame.unionByName, dfs) if dfs else no_rows(self.spark, table)

    def read_slices(self, table: Table, partitions: Iterable[tuple]) -> DataFrame:
        """Read the given partitions without listing the others. Ignores a trial's origin."""
        paths = (f"{table.name}/{_slice_path(table, key)}" for key in partitions)
        partition_dirs = [
            f"{self.root}/{path}" for path in paths if self._folder.has(path)
        ]
        if not partition_dirs:
            return no_rows(self.spark, table)
        return self._rows(table, self.location(table), partition_dirs)

    def slices(self, table: Table) -> list[tuple[str, ...]]:
        """List the partition values under this root as strings, including empty partitions."""
        paths = (
            _list_slice_paths(self.spark, table, self.location(table))
            if table.slice_by
            else []
        )
        keys = (
            [segment.partition("=")[2] for segment in path.split("/")] for path in paths
        )
        return [
            tuple(
                "" if value == _DEFAULT_PARTITION else unquote(value) for value in key
            )
            for key in keys
        ]

    @cached_property
    def _origin(self) -> TableSource | None:
        origin = self.exists() and json.loads(self._folder.read_text(_MARKER)).get(
            "origin"
        )
        return open_tables(self.spark, origin) if origin else None

    def _inherits(self, table: Table) -> bool:
        if self._origin is None or self._folder.has(f"{table.name}/{_UNPARTITIONED}"):
            return False
        return self._origin.holds(table)

    def _rows(
        self, table: Table, base_path: str, partition_dirs: Sequence[str] = ()
    ) -> DataFrame:
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        df = reader.parquet(*partition_dirs or [base_path]).selectExpr(*table.columns)
        # Partition paths encode empty strings and nulls alike; our partition values are never null.
        return df.fillna("", list(table.slice_by)) if table.slice_by else df


class Warehouse(WarehouseReader):
    """Read-write access to the tables under ``root``. Only one job may write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._drafts = Folder(spark, f"{self.root}/{_DRAFTS}")
        if not self.is_settled():
            self._finish_moves()

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, origin: str | None = None
    ) -> "Warehouse":
        """Create a warehouse, optionally seeded with a copy of the tables at ``origin``."""
        warehouse = cls(spark, root)
        if warehouse.exists():
            raise FileExistsError(f"{root} already holds a warehouse")
        if origin:
            source = open_tables(spark, origin)
            tables = filter(source.holds, (STAGING, FACT, *DIMENSIONS, RUN_LOG, LEDGER))
            copy_tasks = (
                partial(warehouse.write, table, source.read(table)) for table in tables
            )
            warehouse.install(*run_concurrently(spark, *copy_tasks))
        warehouse._folder.create_text(_MARKER, "{}")
        return warehouse

    @classmethod
    def trial(cls, spark: SparkSession, origin: str | None = None) -> "Warehouse":
        """Create a trial warehouse in the shared scratch directory for a dry run.

        ``origin`` is neither copied nor modified: reads fall back to it for any data the trial has
        not overwritten. The trial exists for the lifetime of the application.
        """
        with get_scratch_folder(spark).session_entry("warehouse") as root:
            settings = {"origin": origin and Folder(spark, origin).uri}
            Folder(spark, root).create_text(_MARKER, json.dumps(settings))
        return cls(spark, root)

    def write(
        self,
        table: Table,
        data: DataFrame | Iterable[DataFrame],
        partitions: Iterable[tuple] | None = None,
    ) -> PendingWrite:
        """Prepare an overwrite of the given partitions, or of the whole table if omitted.

        ``partitions`` are values of the table's ``slice_by`` columns and must cover all rows; a
        partition with no rows is truncated. Data is written without a shuffle. Multiple DataFrames
        are written sequentially.
        """
        draft_dir = self._written(table, data)
        if partitions is not None:
            return self.adopt(table, draft_dir, partitions)
        if self._origin:
            Folder(self.spark, f"{draft_dir}/{_UNPARTITIONED}").make()
        return PendingWrite(table, draft_dir, {draft_dir: table.name})

    def write_part(self, table: Table, df: DataFrame, name: str) -> PendingWrite:
        """Write a small DataFrame as one file to add to a log table, replacing any of that name."""
        draft_dir = self._written(table, df.coalesce(1), maxRecordsPerFile=0)
        (file,) = (
            file
            for file in Folder(self.spark, draft_dir).names()
            if file.startswith("part-")
        )
        return PendingWrite(
            table, draft_dir, {f"{draft_dir}/{file}": f"{table.name}/{name}.parquet"}
        )

    def new_draft(self) -> str:
        """Return a new draft directory in which to write data for ``adopt``."""
        return self._drafts.new_entry("draft")

    def adopt(
        self, table: Table, draft_dir: str, partitions: Iterable[tuple]
    ) -> PendingWrite:
        """Like ``write``, but for data already in the table's layout in a new draft directory."""
        paths = {_slice_path(table, key) for key in partitions}
        if unexpected := set(_list_slice_paths(self.spark, table, draft_dir)) - paths:
            raise ValueError(
                f"{table.name}: rows outside of the given slices, in {min(unexpected)}"
            )
        return PendingWrite(
            table,
            draft_dir,
            {f"{draft_dir}/{path}": f"{table.name}/{path}" for path in paths},
        )

    def read_draft(self, pending_write: PendingWrite) -> DataFrame:
        """Read the rows of an uncommitted write."""
        if not Folder(self.spark, pending_write.folder).exists():
            return no_rows(self.spark, pending_write.table)
        return self._rows(pending_write.table, pending_write.folder)

    def install(self, *pending_writes: PendingWrite, keep_drafts: bool = False) -> None:
        """Commit all the given writes, or none if the job stops before the commit begins.

        If several writes target the same path, the last one wins. This job's remaining drafts are
        then deleted unless ``keep_drafts`` is set.
        """
        sources = {
            target: path
            for write in pending_writes
            for path, target in write.moves.items()
        }
        for path in sources.values():
            if not (source := Folder(self.spark, path)).exists():
                source.make()
        if sources:
            retired_dir = f"{_RETIRED}/{date.today()}/{uuid.uuid4().hex}"
            moves = {
                target: path.removeprefix(f"{self.root}/")
                for target, path in sources.items()
            }
            self._folder.create_text(
                _MOVES, json.dumps({"retired": retired_dir, "moves": moves})
            )
            self._finish_moves()
        if not keep_drafts:
            self._drafts.discard_own()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table, commit, and read it back."""
        self.install(self.write(table, df))
        return self.read(table)

    def unused_folders(self) -> list[str]:
        """List the daily directories of replaced data and the drafts orphaned by aborted jobs.

        These are never deleted automatically. They are safe to delete when no job is running.
        """
        folders = (
            Folder(self.spark, f"{self.root}/{name}") for name in (_RETIRED, _DRAFTS)
        )
        return [f"{folder.uri}/{name}" for folder in folders for name in folder.names()]

    def _written(
        self, table: Table, data: DataFrame | Iterable[DataFrame], **options: int
    ) -> str:
        draft_dir = self.new_draft()
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()
        ]
        for df in [data] if isinstance(data, DataFrame) else data:
            writer = df.selectExpr(*cast_exprs).write.mode("append").options(**options)
            writer.partitionBy(*table.slice_by).parquet(draft_dir)
        return draft_dir

    def _finish_moves(self) -> None:
        folder = self._folder
        manifest = json.loads(self._folder.read_text(_MOVES))
        for target, source in manifest["moves"].items():
            if folder.has(source):
                if folder.has(target):
                    folder.move(target, f"{manifest['retired']}/{target}")
                folder.move(source, target)
        folder.move(_MOVES, f"{manifest['retired']}/{_MOVES}")


def open_tables(spark: SparkSession, path: str) -> TableSource:
    """Open the warehouse or flat export at ``path`` for reading."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    reader = WarehouseReader(spark, path)
    if not reader.is_settled():
        raise IncompleteCommitError(
            f"{path} is being changed; wait for the job, or rerun it"
        )
    return reader if reader.exists() else Export(spark, path)


def no_rows(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def _slice_path(table: Table, key: tuple) -> str:
    escaped = (
        _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", str(value)) for value in key
    )
    return "/".join(
        f"{name}={value or _DEFAULT_PARTITION}"
        for name, value in zip(table.slice_by, escaped)
    )


def _list_slice_paths(spark: SparkSession, table: Table, base_path: str) -> list[str]:
    paths = [""]
    for column in table.slice_by:
        entries = ((path, Folder(spark, base_path + path).names()) for path in paths)
        paths = [
            f"{path}/{n}"
            for path, names in entries
            for n in names
            if n.startswith(column)
        ]
    return [path[1:] for path in paths]
