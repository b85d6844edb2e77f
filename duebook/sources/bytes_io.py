"""Byte-level I/O on report files that runs inside Spark tasks.

Spark reads a multiline CSV file in a single task, and can only hash a file by holding it in
memory, up to 2 GiB. Here the only sequential pass, the SHA-256, streams the file and collects
record boundaries as it goes; the splits between them are then read in parallel.

This module imports nothing from the package and is pickled by value for the executors.
"""

import hashlib
import json
import os
import sys
from collections.abc import Iterable, Iterator
from posixpath import dirname
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each read from remote storage is a separate request, so files are fetched in large chunks.
FETCH_BYTES = 4 << 20
# Finding record ends takes several 8-byte offsets per quote, many times the size of the block.
BLOCK_BYTES = 128 << 10
# Decoding keeps several copies of a batch in memory.
BATCH_BYTES = 1 << 20
NOTE_SUFFIX = ".duebook-note"

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a local path or an unescaped Hadoop-style URI."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def file_signature(info: fs.FileInfo) -> str:
    """Build a signature from size and modification time, used to detect a replaced file."""
    return f"{info.size}@{info.mtime_ns}"


def get_current_signature(uri: str) -> str:
    """Return the signature of the file currently at ``uri``."""
    filesystem, path = resolve_uri(uri)
    return file_signature(filesystem.get_file_info(path))


def read_sidecar(uri: str) -> dict | None:
    """Read a file's sidecar metadata, if it has any. See ``deliveries.write_deliveries``."""
    filesystem, path = resolve_uri(uri + NOTE_SUFFIX)
    if not filesystem.get_file_info(path).is_file:
        return None
    return json.loads(b"".join(read_blocks(uri + NOTE_SUFFIX)))


def read_blocks(uri: str) -> Iterator[bytes]:
    """Stream a file in blocks of ``BLOCK_BYTES``."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=FETCH_BYTES
    ) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


def write_blocks(uri: str, blocks: Iterable[bytes]) -> None:
    """Write a file atomically. Each attempt uses its own temp file, so task retries are safe."""
    filesystem, path = resolve_uri(uri)
    temp_path = f"{dirname(path)}/.draft-{uuid4().hex}"
    filesystem.create_dir(dirname(path))
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        for block in blocks:
            sink.write(block)
    filesystem.move(temp_path, path)


def find_record_ends(block: bytes, in_quotes: bool = False) -> np.ndarray:
    """Return the offset just past each unquoted line feed."""
    data = np.frombuffer(block, np.uint8)
    newlines = np.flatnonzero(data == ord("\n"))
    quotes = np.flatnonzero(data == ord('"'))
    return newlines[np.searchsorted(quotes, newlines) % 2 == in_quotes] + 1


class RecordBoundaryScanner:
    """Finds record boundaries in a file's blocks, up to the first quote in the middle of a field.

    After such a quote the boundaries are ambiguous, and the file fails regardless of what follows.
    """

    def __init__(self, delimiter: bytes):
        self._borders = np.frombuffer(delimiter + b'"\r\n', np.uint8)
        self._last_byte = b"\n"
        self.offset = 0
        self.in_quotes = False
        self.broken = False

    def ends(self, block: bytes) -> np.ndarray:
        """Scan the next block and return the file offsets at which its records end."""
        start, self.offset = self.offset, self.offset + len(block)
        if self.broken:
            return np.zeros(0, np.int64)
        # Recheck the last byte of the previous block, and assume the byte after this one is valid.
        data = np.frombuffer(self._last_byte + block + b"\n", np.uint8)
        quotes = np.flatnonzero(data == ord('"'))
        first_is_opening = self.in_quotes == (self._last_byte == b'"')
        opening = quotes[not first_is_opening :: 2]
        closing = quotes[first_is_opening::2]
        follows_bom = (start + opening == 4) & (data[opening - 1] == 0xBF)
        misplaced = np.union1d(
            opening[~np.isin(data[opening - 1], self._borders) & ~follows_bom],
            closing[~np.isin(data[closing + 1], self._borders)],
        )
        ends = find_record_ends(block, self.in_quotes)
        self.in_quotes, self._last_byte = (
            len(quotes) % 2 == first_is_opening,
            block[-1:],
        )
        self.broken = len(misplaced) > 0
        return (ends[ends < misplaced[0]] if self.broken else ends) + start


def hash_and_split(
    blocks: Iterable[bytes],
    piece_bytes: int,
    delimiter: bytes,
    malformed_range: list[int] | None = None,
) -> tuple[str, dict[int, int]]:
    """Return a file's SHA-256 and a map of split offsets to the number of records before each.

    The first offset ends the header, and the others are about ``piece_bytes`` apart. They stop
    after the first record with malformed quoting, which is treated as one line unless
    ``malformed_range`` gives its byte range. This prevents a stray quote from turning the rest of
    the file into one huge record.
    """
    digest = hashlib.sha256()
    scanner = RecordBoundaryScanner(delimiter)
    split_points = {}
    record_count = next_split = last_end = next_line_end = 0
    for block in blocks:
        digest.update(block)
        start, ends = scanner.offset, scanner.ends(block)
        ends = ends[ends <= malformed_range[0]] if malformed_range else ends
        while (index := int(np.searchsorted(ends, next_split))) < len(ends):
            split_points[int(ends[index])] = record_count + index + 1
            next_split = ends[index] + piece_bytes
        if len(ends):
            record_count = record_count + len(ends)
            last_end = int(ends[-1])
            next_line_end = 0
        if (
            not next_line_end
            and (newline := block.find(b"\n", max(last_end - start, 0))) >= 0
        ):
            next_line_end = start + newline + 1

    if record_count:
        split_points[last_end] = record_count
    if malformed_range:
        split_points[malformed_range[1]] = record_count + 1
    elif last_end < scanner.offset:
        is_malformed = scanner.broken or scanner.in_quotes
        split_points[
            next_line_end if is_malformed and next_line_end else scanner.offset
        ] = (record_count + 1)
    return digest.hexdigest(), split_points


def read_range(uri: str, signature: str, start: int, end: int) -> bytes | None:
    """Read a byte range, or return ``None`` if the file no longer matches ``signature``."""
    filesystem, path = resolve_uri(uri)
    try:
        with filesystem.open_input_file(path) as source:
            data = source.read_at(end - start, start)
    except FileNotFoundError:
        return None
    return data if get_current_signature(uri) == signature else None


def read_batches(
    uri: str, signature: str, start: int, end: int
) -> Iterator[bytes | None]:
    """Yield the bytes between two record boundaries in batches of whole records.

    A batch holds up to ``BATCH_BYTES``, unless its first record is larger. Yields ``None`` and
    stops if the file is missing or has changed.
    """
    filesystem, path = resolve_uri(uri)
    try:
        with filesystem.open_input_file(path) as source:
            read_size = BATCH_BYTES
            while start < end:
                data = source.read_at(min(read_size, end - start), start)
                if file_signature(filesystem.get_file_info(path)) != signature:
                    yield None
                    return
                is_last = start + read_size >= end
                if length := (
                    end - start
                    if is_last
                    else int(find_record_ends(data).max(initial=0))
                ):
                    yield data[:length]
                start, read_size = start + length, (
                    BATCH_BYTES if length else 2 * read_size
                )
    except FileNotFoundError:
        yield None


def read_split(
    uri: str,
    signature: str,
    start: int,
    end: int,
    encoding: str,
    crlf: bool,
    single: bool = False,
) -> Iterator[pa.Array]:
    """Stream a split through ``decode_records``, so memory use does not grow with split size."""
    read_args = (uri, signature, start, end)
    for data in [read_range(*read_args)] if single else read_batches(*read_args):
        yield (records := decode_records(data, encoding, crlf, single))
        if records.null_count:
            return


def decode_records(
    data: bytes | None, encoding: str, crlf: bool, single: bool = False
) -> pa.Array:
    """Decode the bytes between two record boundaries into records without line endings.

    The result ends with a null at the first undecodable record. Empty input gives a single null.
    """
    if not data:
        return pa.nulls(1, pa.string())
    try:
        text = data.decode(encoding).removesuffix("\n").encode() + b"\n"
    except UnicodeDecodeError as error:
        valid_end = (
            0 if single else find_record_ends(data[: error.start]).max(initial=0)
        )
        valid_records = (
            [decode_records(data[:valid_end], encoding, crlf)] if valid_end else []
        )
        return pa.concat_arrays([*valid_records, pa.nulls(1, pa.string())])
    offsets = np.union1d(
        [] if single else find_record_ends(text), [0, len(text)]
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    records = pc.binary_slice(
        pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers), 0, -1
    )
    if crlf:
        records = pc.if_else(
            pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
        )
    return records.cast(pa.string())
