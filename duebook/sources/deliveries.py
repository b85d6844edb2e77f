"""Reconstruct delivered files from the ``inbox_archivo`` and ``inbox_registro`` tables.

A file consists of its header, if any, and its records ordered by ``registro_id``, each followed by
a line feed. Records are sorted and encoded across the cluster into ordered part files. The
remaining per-file work, hashing or concatenating the parts, is sequential and streams them.
"""

import glob
import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract

from duebook.functions.parsing import has_date_in_name, parse_report_date
from duebook.sizing import broadcast_if_small, create_local_df, cache_metadata
from duebook.sources import bytes_io
from duebook.sources.inbox import Inbox, day_folder
from duebook.sources.scratch import get_scratch_folder

# A block of consecutive lines, and the end offset of each line within the block.
Lines = tuple[bytes, np.ndarray]

# A company's reports are named RV_<company> <anything>.csv.
REPORT_PREFIX, REPORT_SUFFIX = "RV_", ".csv"
LOAD_ORDER = ("fecha_recibido", "empresa", "nombre_archivo", "archivo_id")

_BUFFER_BYTES = 1 << 20


def report_pattern(company: str) -> str:
    """Return the standard glob pattern for a company's report file names."""
    return f"{REPORT_PREFIX}{glob.escape(company)} *{REPORT_SUFFIX}"


def filter_reports(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries that match their company's report pattern, and add the report date."""
    name = col("nombre_archivo")
    prefix = concat(lit(REPORT_PREFIX), "empresa", lit(" "))
    return deliveries.where(
        name.startswith(prefix) & name.endswith(REPORT_SUFFIX)
    ).withColumns(
        {
            "fecha_carga": parse_report_date(name, col("fecha_recibido")),
            "fecha_en_nombre": has_date_in_name(name),
        }
    )


def compute_fingerprints(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the SHA-256 (``hash_archivo``) and size (``bytes_file``) per ``archivo_id``."""

    def compute_fingerprint(file: dict, content: Iterator[Lines]) -> dict:
        digest, size = hashlib.sha256(), 0
        for block, _ in content:
            digest.update(block)
            size += len(block)
        return {"hash_archivo": digest.hexdigest(), "bytes_file": size}

    files = cache_metadata(deliveries.select("archivo_id", "encabezado"))
    file_ids = broadcast_if_small(files.select("archivo_id"))
    records = records.join(file_ids, "archivo_id", "left_semi")
    return _map_files(
        files, records, compute_fingerprint, "hash_archivo string, bytes_file bigint"
    )


@dataclass(frozen=True)
class DeliveryInboxes:
    """Inboxes under ``root`` that contain the delivered files."""

    root: str
    inboxes: list[Inbox]


def write_deliveries(
    deliveries: DataFrame, records: DataFrame, root: str
) -> DeliveryInboxes:
    """Write each delivery as a file into inboxes under ``root``, with one folder per day.

    Metadata that the file itself cannot carry goes into a sidecar: the original name, which may
    not be a valid file name; whether the first line is a header; that line endings are LF; and
    the byte range of the first record whose boundary a reader would not detect correctly.
    """
    inboxes, copy_counts, targets = {}, Counter(), []
    for file in sorted(deliveries.collect()):
        company = file.empresa
        name = file.nombre_archivo
        delimiter = file.delimitador
        new_inbox = Inbox(
            company, f"{root}/inbox-{len(inboxes)}", report_pattern(company), delimiter
        )
        inbox = inboxes.setdefault((company, delimiter), new_inbox)
        copy_counts[delivery_key := (file.fecha_recibido, company, name)] += 1
        folder = day_folder(
            inbox.folder, file.fecha_recibido, copy_counts[delivery_key]
        )
        uri = f"{folder}/{file.archivo_id}.csv"
        targets.append((file.archivo_id, file.encabezado, name, delimiter, uri))

    def write_file(file: dict, content: Iterator[Lines]) -> dict:
        sidecar = {
            "name": file["name"],
            "has_header": file["encabezado"] is not None,
            "crlf": False,
        }
        scanner = bytes_io.RecordBoundaryScanner(file["delimiter"].encode())

        def scan_blocks() -> Iterator[bytes]:
            for block, line_ends in content:
                bounds = np.append(0, line_ends) + scanner.offset
                detected_ends = np.append(scanner.ends(block), -1)[: len(line_ends)]
                for line in np.flatnonzero(
                    detected_ends != bounds[1 : len(detected_ends) + 1]
                )[:1]:
                    sidecar.setdefault("damaged", bounds[line : line + 2].tolist())
                yield block

        bytes_io.write_blocks(file["uri"], scan_blocks())
        bytes_io.write_blocks(
            file["uri"] + bytes_io.NOTE_SUFFIX, [json.dumps(sidecar).encode()]
        )
        return {"uri": file["uri"]}

    ddl = "archivo_id bigint, encabezado string, name string, delimiter string, uri string"
    _map_files(
        create_local_df(deliveries.sparkSession, targets, ddl),
        records,
        write_file,
        "uri string",
    )
    return DeliveryInboxes(root, list(inboxes.values()))


def with_delivery_ids(report: DataFrame) -> DataFrame:
    """Add ``archivo_id``, parsed from the file name in ``uri``."""
    stem = regexp_extract("uri", r"([^/]+)\.csv$", 1)
    return report.withColumn("archivo_id", stem.cast("long"))


def _map_files(
    files: DataFrame,
    records: DataFrame,
    process_file: Callable[[dict, Iterator[Lines]], dict],
    result_ddl: str,
) -> DataFrame:
    """Run ``process_file`` in a task on each file's row and lines, returning one row per file."""
    with get_scratch_folder(files.sparkSession).temporary_entry("parts") as parts_dir:

        def encode_lines(texts: pa.Array) -> Lines:
            lines = pc.binary_join_element_wise(texts, "", "\n")
            ends = np.cumsum(pc.binary_length(lines).to_numpy())
            return lines.buffers()[2][: ends[-1]].to_pybytes(), ends

        def read_lines(file: dict) -> Iterator[Lines]:
            if file["encabezado"] is not None:
                yield encode_lines(pa.array([file["encabezado"]]))
            filesystem, path = bytes_io.resolve_uri(
                f"{parts_dir}/archivo_id={file['archivo_id']}"
            )
            entries = filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            names = [
                entry.base_name
                for entry in entries
                if entry.base_name.startswith("part-")
            ]
            for name in sorted(names, key=lambda name: int(name.split("-")[1])):
                with filesystem.open_input_file(f"{path}/{name}") as part:
                    # Without a read buffer, the reader loads a whole row group into memory.
                    reader = pq.ParquetFile(
                        part, buffer_size=_BUFFER_BYTES, pre_buffer=False
                    )
                    for batch in reader.iter_batches(1024, use_threads=False):
                        yield encode_lines(batch["texto"])

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file in (file for batch in batches for file in batch.to_pylist()):
                result = {
                    "archivo_id": file["archivo_id"],
                    **process_file(file, read_lines(file)),
                }
                yield pa.RecordBatch.from_pylist([result])

        sorted_df = records.orderBy("archivo_id", "registro_id").select(
            "archivo_id", "texto"
        )
        sorted_df.write.partitionBy("archivo_id").option(
            "maxRecordsPerFile", 0
        ).parquet(parts_dir)
        return cache_metadata(
            files.mapInArrow(process_partition, f"archivo_id bigint, {result_ddl}")
        )
