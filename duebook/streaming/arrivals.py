"""Streaming source for report files arriving in the inboxes.

Spark's file source tracks files by path, so it misses corrected files redelivered under the same
name, and it skips empty files. This source also tracks each pending file's size and modification
time. It emits file metadata only; the daily load reads the contents.
"""

import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from duebook.sources.inbox import INBOX_FILE_DDL, Inbox, InboxFile, list_inbox_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_inbox_stream(
    spark: SparkSession, inboxes: Sequence[Inbox], files_per_batch: int
) -> DataFrame:
    """Return a stream with one ``InboxFile`` row per new or modified file, in load order."""
    spark.dataSource.register(InboxSource)
    inboxes_json = json.dumps([asdict(inbox) for inbox in inboxes])
    reader = spark.readStream.format(InboxSource.name())
    return reader.load(inboxes=inboxes_json, files_per_batch=files_per_batch)


class InboxSource(DataSource):
    """The streaming data source used by ``read_inbox_stream``."""

    @classmethod
    def name(cls) -> str:
        return "duebook_inbox"

    def schema(self) -> str:
        return INBOX_FILE_DDL

    def simpleStreamReader(self, schema: object) -> "InboxReader":
        inboxes = [Inbox(**inbox) for inbox in json.loads(self.options["inboxes"])]
        return InboxReader(inboxes, int(self.options["files_per_batch"]))


class InboxReader(SimpleDataSourceStreamReader):
    """Stream reader whose offsets list the emitted files that were still in an inbox at the time.

    Offsets stay small because loaded files leave the inbox and are dropped from later offsets.
    """

    def __init__(self, inboxes: Sequence[Inbox], files_per_batch: int):
        self._inboxes = inboxes
        self._files_per_batch = files_per_batch

    def initialOffset(self) -> dict:
        return {"files": []}

    def read(self, start: dict) -> tuple[Iterator[InboxFile], dict]:
        seen = _files_from_offset(start)
        pending = {
            (file.uri, file.stamp): file for file in list_inbox_files(self._inboxes)
        }
        new_files = [file for key, file in pending.items() if key not in seen][
            : self._files_per_batch
        ]
        if not new_files:
            return iter([]), start
        remaining = [file for key, file in seen.items() if key in pending]
        return iter(new_files), {
            "files": [[str(file[0]), *file[1:]] for file in remaining + new_files]
        }

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[InboxFile]:
        seen = _files_from_offset(start)
        return iter(
            [file for key, file in _files_from_offset(end).items() if key not in seen]
        )


def _files_from_offset(offset: dict) -> dict[tuple[str, str], InboxFile]:
    files = (
        InboxFile(date.fromisoformat(iso_date), *rest)
        for iso_date, *rest in offset["files"]
    )
    return {(file.uri, file.stamp): file for file in files}
