"""The landing folders into which companies deliver their reports.

A file directly in its company's inbox is treated as received on the run date. Backlog files go in
a ``YYYY-MM-DD`` subfolder named for the date received. Another file with the same name and date
goes in ``YYYY-MM-DD.2``, and so on. Loaded files are archived in the same layout, so the processed
folder can serve as an inbox for a full reload. If a file has a sidecar, the name in the sidecar
overrides the file name.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from fnmatch import fnmatchcase
from itertools import count
from posixpath import basename, dirname
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

from duebook.sources.bytes_io import (
    NOTE_SUFFIX,
    get_current_signature,
    resolve_uri,
    read_sidecar,
    file_signature,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAY_FOLDER = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:\.([0-9]+))?")


@dataclass(frozen=True)
class Inbox:
    """The landing folder, file name pattern and CSV format of one company's reports."""

    company: str
    folder: str
    pattern: str
    delimiter: str = ","
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        if b'"\r\n'.decode(self.encoding, "replace") != '"\r\n':
            raise ValueError(
                f"{self.encoding} does not write quotes and line ends as ASCII does"
            )


class InboxFile(NamedTuple):
    """A pending file in an inbox. Instances sort in load order."""

    fecha_recibido: date
    empresa: str
    nombre_archivo: str
    copy: int
    uri: str
    bytes_file: int
    stamp: str
    delimitador: str
    encoding: str


INBOX_FILE_DDL = (
    "fecha_recibido date, empresa string, nombre_archivo string, copy bigint, uri string, "
    "bytes_file bigint, stamp string, delimitador string, encoding string"
)


def list_inbox_files(
    inboxes: Iterable[Inbox], today: date | None = None
) -> list[InboxFile]:
    """List the files that match their inbox's pattern, sorted by date received, company and name.

    A missing inbox folder is treated as empty.
    """
    today = today or date.today()
    return sorted(
        file
        for inbox in inboxes
        for file in _iter_inbox_files(inbox, inbox.folder, today, 1)
    )


def is_waiting(file: InboxFile) -> bool:
    """Return whether a listed file is still in its inbox, unchanged."""
    return get_current_signature(file.uri) == file.stamp


def company_folder(root: str, company: str) -> str:
    """Return a company's folder under ``root``, with the company name URL-encoded."""
    return f"{root}/empresa={quote(company, safe='')}"


def day_folder(parent: str, received_date: date, copy_number: int) -> str:
    """Return the subfolder for a date, suffixed with ``copy_number`` for repeated file names."""
    return f"{parent}/{received_date}" + (f".{copy_number}" if copy_number > 1 else "")


def move_file(source_uri: str, target_uri: str) -> None:
    """Move a file within its file system. The target must not exist."""
    source_fs, source_path = resolve_uri(source_uri)
    target_fs, target_path = resolve_uri(target_uri)
    if not source_fs.equals(target_fs):
        raise ValueError(f"{target_uri} is not on the same file system as {source_uri}")
    if source_fs.get_file_info(target_path).type != fs.FileType.NotFound:
        raise FileExistsError(target_uri)
    source_fs.create_dir(dirname(target_path))
    source_fs.move(source_path, target_path)


def archive_file(file: InboxFile, processed_dir: str) -> None:
    """Move a loaded file to the processed folder without overwriting an earlier one.

    If a correction has replaced the file since it was listed, it is left for the next run.
    """
    if not is_waiting(file):
        return
    for copy_number in count(1):
        folder = day_folder(
            company_folder(processed_dir, file.empresa),
            file.fecha_recibido,
            copy_number,
        )
        with suppress(FileExistsError):
            move_file(file.uri, target_uri := f"{folder}/{basename(file.uri)}")
            break
    if read_sidecar(file.uri):
        move_file(file.uri + NOTE_SUFFIX, target_uri + NOTE_SUFFIX)


def processed_inboxes(inboxes: Iterable[Inbox], processed_dir: str) -> list[Inbox]:
    """Return copies of the inboxes that point to their archived files."""
    return [
        replace(inbox, folder=company_folder(processed_dir, inbox.company))
        for inbox in inboxes
    ]


def _iter_inbox_files(
    inbox: Inbox, folder: str, received_date: date, copy_number: int
) -> Iterator[InboxFile]:
    filesystem, path = resolve_uri(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    sidecars = {
        entry.base_name for entry in entries if entry.base_name.endswith(NOTE_SUFFIX)
    }
    for entry in entries:
        uri = f"{folder}/{entry.base_name}"
        name = (
            read_sidecar(uri)["name"]
            if entry.base_name + NOTE_SUFFIX in sidecars
            else entry.base_name
        )
        if (
            entry.is_file
            and entry.base_name not in sidecars
            and fnmatchcase(name, inbox.pattern)
        ):
            sort_key = (received_date, inbox.company, name, copy_number, uri)
            yield InboxFile(
                *sort_key,
                entry.size,
                file_signature(entry),
                inbox.delimiter,
                inbox.encoding,
            )
        elif (
            not entry.is_file
            and folder == inbox.folder
            and (date_and_copy := _parse_day_folder(name))
        ):
            yield from _iter_inbox_files(inbox, uri, *date_and_copy)


def _parse_day_folder(folder_name: str) -> tuple[date, int] | None:
    """Parse a ``day_folder`` name into its date and copy number; return ``None`` for any other."""
    with suppress(ValueError):
        if match := _DAY_FOLDER.fullmatch(folder_name):
            return date.fromisoformat(match[1]), int(match[2] or 1)
    return None
