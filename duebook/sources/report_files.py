"""Read report files into DataFrames of file metadata and raw records."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.functions.parsing import parse_report_date
from duebook.model import INBOX_RECORDS
from duebook.sizing import create_local_df
from duebook.sources import bytes_io
from duebook.sources.inbox import INBOX_FILE_DDL, InboxFile

# Splits are as large as possible while still giving each core several of them.
_MIN_PIECE_BYTES = 1 << 20
_MAX_PIECE_BYTES = 32 << 20
_PIECES_PER_CORE = 8
_TASK_BYTES = 256 << 20

_LISTED_DDL = f"{INBOX_FILE_DDL}, orden bigint, archivo_id bigint"
_FOUND_DDL = (
    "hash_archivo string, encabezado string, crlf boolean, cuts array<array<bigint>>"
)
_FOUND = pa.schema(
    {
        "hash_archivo": pa.string(),
        "encabezado": pa.string(),
        "crlf": pa.bool_(),
        "cuts": pa.list_(pa.list_(pa.int64())),
    }
)


def inspect_files(
    spark: SparkSession, files: Sequence[InboxFile], piece_bytes: int | None = None
) -> DataFrame:
    """Stream each file once to get its hash, header and split points (``cuts``).

    Report dates are parsed from file names, and ``orden`` and ``archivo_id`` follow the input
    order. The line ending is detected from the header. A file that cannot be opened has a null
    hash.
    """
    if piece_bytes is None:
        num_splits = spark.sparkContext.defaultParallelism * _PIECES_PER_CORE
        bytes_per_split = sum(file.bytes_file for file in files) // num_splits
        piece_bytes = min(max(bytes_per_split, _MIN_PIECE_BYTES), _MAX_PIECE_BYTES)

    def inspect_file(file: dict) -> dict:
        uri, encoding = file["uri"], file["encoding"]
        delimiter = file["delimitador"].encode(encoding, "replace")
        try:
            sidecar = bytes_io.read_sidecar(uri) or {}
            blocks = bytes_io.read_blocks(uri)
            malformed_range = sidecar.get("damaged")
            digest, split_points = bytes_io.hash_and_split(
                blocks, piece_bytes, delimiter, malformed_range
            )
        except (FileNotFoundError, PermissionError):
            return file
        file = file | {"hash_archivo": digest, "cuts": list(split_points.items())}
        if split_points and sidecar.get("has_header", True):
            line = bytes_io.read_range(uri, file["stamp"], 0, min(split_points)) or b""
            crlf = sidecar.get("crlf", line.endswith(b"\r\n"))
            header = bytes_io.decode_records(line, encoding, crlf, single=True)[
                0
            ].as_py()
            file |= {"crlf": crlf, "encabezado": header}
        return file

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [inspect_file(file) for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(
                results, pa.schema([*batch.schema, *_FOUND])
            )

    numbered = [(*file, number, number) for number, file in enumerate(files, start=1)]
    # Tasks get contiguous row ranges, so distribute the files round-robin by size to avoid skew.
    numbered.sort(key=lambda row: -files[row[-1] - 1].bytes_file)
    num_tasks = spark.sparkContext.defaultParallelism
    balanced_rows = [
        row for task_id in range(num_tasks) for row in numbered[task_id::num_tasks]
    ]
    files_df = create_local_df(spark, balanced_rows, _LISTED_DDL)
    inspected_df = files_df.mapInArrow(
        inspect_partition, f"{_LISTED_DDL}, {_FOUND_DDL}"
    )
    report_date = parse_report_date(col("nombre_archivo"), col("fecha_recibido"))
    return inspected_df.withColumn("fecha_carga", report_date)


def read_records(inspected_df: DataFrame) -> DataFrame:
    """Read the raw records (``texto``) of inspected files; ``registro_id`` starts at 1 per file.

    Consecutive splits are packed into tasks of about equal size, so a large file is read by many
    tasks and each task reads few files. A record is null if it cannot be decoded or if its file
    changed after it was hashed. Either case fails the file.
    """
    spark = inspected_df.sparkSession
    columns = ("archivo_id", "uri", "stamp", "encoding", "crlf", "bytes_file", "cuts")
    files = inspected_df.where("cuts IS NOT NULL").select(*columns).collect()
    total_bytes = sum(file.bytes_file for file in files)
    bytes_per_task = min(
        total_bytes // spark.sparkContext.defaultParallelism + 1, _TASK_BYTES
    )
    task_splits, offset = defaultdict(list), 0
    for *file, size, split_points in files:
        for start, end in pairwise(split_points):
            task_splits[(offset + start[0]) // bytes_per_task].append(
                (file, start, end)
            )
        offset += size
    broadcast_splits = spark.sparkContext.broadcast(list(task_splits.values()))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            for file, (start, start_id), (end, end_id) in broadcast_splits.value[
                task_id
            ]:
                file_id, uri, signature, encoding, crlf = file
                single = end_id == start_id + 1
                for texts in bytes_io.read_split(
                    uri, signature, start, end, encoding, crlf, single
                ):
                    ids = [
                        np.arange(len(texts)) + start_id,
                        pa.repeat(file_id, len(texts)),
                    ]
                    yield pa.record_batch(
                        [*ids, texts], ["registro_id", "archivo_id", "texto"]
                    )
                    start_id += len(texts)

    return spark.range(0, len(task_splits), 1, max(len(task_splits), 1)).mapInArrow(
        read_partition, INBOX_RECORDS.ddl
    )
