"""Tests that large files stream through Python in small batches. All content is synthetic."""

import hashlib
import re
import tracemalloc
from random import Random

import pyarrow as pa
import pytest

from duebook.model import INBOX_FILES, INBOX_RECORDS
from duebook.queries import loads
from duebook.sources import bytes_io, deliveries, report_files
from tests.support import day, write_export, collect_sorted_rows

COUNT, ADDRESS = 6000, "Calle ñ\n" * 100
VALID_RECORDS = [f'K{i:04};"{ADDRESS}";1' for i in range(COUNT)]


def export_single_delivery(export_dir, raw_records: list[str]) -> str:
    file = {
        "archivo_id": 1,
        "empresa": "E1",
        "nombre_archivo": "RV_E1 01-05-2025.csv",
        "fecha_recibido": day(2),
        "delimitador": ";",
        "encabezado": "numero_contrato;direccion_cliente;monto_por_cobrar",
    }
    records = (
        {"registro_id": n, "archivo_id": 1, "texto": text}
        for n, text in enumerate(raw_records)
    )
    return write_export(export_dir, {INBOX_FILES: [file], INBOX_RECORDS: records})


@pytest.fixture
def large_batches(spark, monkeypatch):
    """Force the maximum split size, as in a backlog load, and count Arrow batches over 2 MiB."""
    dataframe_cls = type(spark.range(1))
    oversized_count = spark.sparkContext.accumulator(0)
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def count_oversized_batches(batches):
            for batch in func(batches):
                oversized_count.add(int(batch.nbytes > 2 << 20))
                yield batch

        return map_in_arrow(df, count_oversized_batches, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(report_files, "_MIN_PIECE_BYTES", report_files._MAX_PIECE_BYTES)
    return oversized_count


@pytest.mark.parametrize("batch_bytes", [1, 2, 7, 1000])
@pytest.mark.parametrize(
    ("tail", "last"), [(b"end", "end"), (b"\xf1\r\nlost\r\n", None)]
)
def test_batches_end_on_record_boundaries(
    tmp_path, monkeypatch, batch_bytes, tail, last
):
    records = ['"a\r\nñ";c', "", '"""\n""";""', "x" * 50]
    data = "".join(f"{record}\r\n" for record in ["h", *records]).encode() + tail
    (file := tmp_path / "a.csv").write_bytes(data)
    monkeypatch.setattr(bytes_io, "BATCH_BYTES", batch_bytes)
    signature = bytes_io.get_current_signature(str(file))
    batches = bytes_io.read_split(
        str(file), signature, 3, len(data), "utf-8", crlf=True
    )
    assert pa.chunked_array(batches).to_pylist() == [*records, last]


def test_file_modified_between_batches_ends_with_null_record(tmp_path, monkeypatch):
    (file := tmp_path / "a.csv").write_bytes(b"1\n2\n3\n")
    monkeypatch.setattr(bytes_io, "BATCH_BYTES", 2)
    signature = bytes_io.get_current_signature(str(file))
    batches = bytes_io.read_split(str(file), signature, 0, 6, "utf-8", crlf=False)
    assert next(batches).to_pylist() == ["1"]
    file.write_bytes(b"4\n5\n6\n7\n")
    assert [batch.to_pylist() for batch in batches] == [[None]]


def test_large_file_is_loaded_in_small_batches(spark, tmp_path, large_batches):
    summary_df = loads.daily_load_to_summary(
        spark, export_single_delivery(tmp_path, VALID_RECORDS)
    )
    assert collect_sorted_rows(summary_df, "contratos", "total_por_cobrar") == [
        (COUNT, COUNT)
    ]
    assert large_batches.value == 0


def test_delivery_is_reassembled_without_buffering_a_row_group(
    spark, settings, tmp_path
):
    def measure_memory(file, content):
        baseline_bytes = pa.total_allocated_bytes()
        samples = [
            (len(ends), pa.total_allocated_bytes() - baseline_bytes)
            for _, ends in content
        ]
        return {
            "lines": sum(lines for lines, _ in samples),
            "held": max(allocated for _, allocated in samples),
        }

    rng = Random(0)
    export_dir = export_single_delivery(
        tmp_path, [rng.randbytes(100).hex() for _ in range(160_000)]
    )
    inbox_dfs = (
        spark.read.parquet(f"{export_dir}/{t.name}.parquet")
        for t in (INBOX_FILES, INBOX_RECORDS)
    )
    settings({"spark.sql.shuffle.partitions": 1})
    (metrics,) = deliveries._map_files(
        *inbox_dfs, measure_memory, "lines bigint, held bigint"
    ).collect()
    assert metrics.lines == 160_001
    assert metrics.held < 12 << 20


def test_error_late_in_large_file_is_diagnosed_in_small_batches(
    spark, tmp_path, large_batches
):
    export_dir = export_single_delivery(
        tmp_path, [*VALID_RECORDS[:5000], "K;a;many", *VALID_RECORDS[5000:]]
    )
    failed_df = loads.failed_load_diagnosis(spark, export_dir)
    assert collect_sorted_rows(failed_df, "posicion", "columna", "valor") == [
        (5001, "monto_por_cobrar", "many")
    ]
    assert large_batches.value == 0


def test_large_file_is_fully_staged_in_small_batches(spark, tmp_path, large_batches):
    staged_df = loads.ingest_to_staging(
        spark, export_single_delivery(tmp_path, VALID_RECORDS)
    )
    expected = [(f"K{i:04}", ADDRESS) for i in range(COUNT)]
    assert (
        collect_sorted_rows(staged_df, "numero_contrato", "direccion_cliente")
        == expected
    )
    assert large_batches.value == 0


def test_load_uses_one_python_worker_per_task(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(1))
    python_operator_counts = []
    to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        python_operator_counts.append(
            len(re.findall("MapInArrow|ArrowEvalPython", plan))
        )
        return to_arrow(df)

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    failed_df = loads.failed_load_diagnosis(
        spark, export_single_delivery(tmp_path, ["K1;a;1", "K2;a;many"])
    )
    assert collect_sorted_rows(failed_df, "posicion", "columna", "valor") == [
        (2, "monto_por_cobrar", "many")
    ]
    assert max(python_operator_counts) == 1


def test_hashing_memory_does_not_grow_with_file_size(tmp_path):
    line = b";".join([b'"a\nvalue"'] * 32) + b"\n"
    peak_bytes = []
    for count in (2_000, 20_000):
        (file := tmp_path / f"{count}.csv").write_bytes(line * count)
        tracemalloc.start()
        try:
            digest, split_points = bytes_io.hash_and_split(
                bytes_io.read_blocks(str(file)), 1 << 20, b";"
            )
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        assert digest == hashlib.sha256(line * count).hexdigest()
        assert max(split_points.values()) == count
        assert all(
            offset == record_count * len(line)
            for offset, record_count in split_points.items()
        )
    assert peak_bytes[1] < 1.1 * peak_bytes[0]
