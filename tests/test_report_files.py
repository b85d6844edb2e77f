"""Tests for listing, hashing and reading files. All content, valid or malformed, is synthetic."""

import hashlib

import pytest

from duebook.sources import bytes_io
from duebook.sources.inbox import (
    Inbox,
    list_inbox_files,
    processed_inboxes,
    archive_file,
)
from duebook.sources.report_files import inspect_files, read_records
from tests.support import day, largest_partition_share, collect_sorted_rows


def create_inbox(folder, files: dict[str, bytes], **dialect) -> Inbox:
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    return Inbox(folder.name, str(folder), "*.csv", **dialect)


def test_files_are_sorted_by_date_company_and_name(tmp_path):
    names = [
        "b.csv",
        "a.csv",
        "a.txt",
        "2025-05-03/z.csv",
        "2025-05-03.2/z.csv",
        "old/c.csv",
    ]
    inboxes = [
        create_inbox(tmp_path / "E2", {"a.csv": b""}),
        create_inbox(tmp_path / "E1", dict.fromkeys([*names, "2025-02-30/d.csv"], b"")),
        Inbox("E3", str(tmp_path / "missing"), "*.csv"),
    ]
    paths = [
        file.uri.removeprefix(f"{tmp_path}/")
        for file in list_inbox_files(inboxes, today=day(9))
    ]
    backlog = ["E1/2025-05-03/z.csv", "E1/2025-05-03.2/z.csv"]
    assert paths == [*backlog, "E1/a.csv", "E1/b.csv", "E2/a.csv"]


def test_archiving_never_overwrites_and_skips_modified_files(tmp_path):
    processed_dir = str(tmp_path / "processed")
    for data in (b"1", b"22"):
        inboxes = [create_inbox(tmp_path / "E1", {"a.csv": data})]
        (file,) = list_inbox_files(inboxes)
        archive_file(file, processed_dir)
    create_inbox(tmp_path / "E1", {"a.csv": b"333"})
    archive_file(file, processed_dir)
    assert [
        f.bytes_file
        for f in list_inbox_files(processed_inboxes(inboxes, processed_dir))
    ] == [1, 2]
    assert [f.bytes_file for f in list_inbox_files(inboxes)] == [3]


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 1000])
def test_splits_align_with_record_boundaries_for_any_block_size(block_bytes):
    records = [
        b'\xef\xbb\xbf"a\nb";c\n',
        b"\n",
        b'"""\n""";""\n',
        b"last without a line feed",
    ]
    data = b"".join(records)
    blocks = (
        data[start : start + block_bytes] for start in range(0, len(data), block_bytes)
    )
    digest, split_points = bytes_io.hash_and_split(
        blocks, piece_bytes=1, delimiter=b";"
    )
    assert digest == hashlib.sha256(data).hexdigest()
    assert [
        data[start:end]
        for start, end in zip([0, *split_points], split_points, strict=False)
    ] == records


@pytest.mark.parametrize("block_bytes", [1, 2, 5, 1000])
@pytest.mark.parametrize(
    "broken", [b'5" screen;1\n', b'"unclosed;1\n', b'"closed"early;1\n']
)
@pytest.mark.parametrize("rest", [b"a;1\n", b'"a";1\n'])
def test_splitting_stops_after_line_with_malformed_quoting(block_bytes, broken, rest):
    data = b'x;y\n"a\n";1\n' + broken + rest * 20
    blocks = (
        data[start : start + block_bytes] for start in range(0, len(data), block_bytes)
    )
    digest, split_points = bytes_io.hash_and_split(
        blocks, piece_bytes=500, delimiter=b";"
    )
    assert digest == hashlib.sha256(data).hexdigest()
    assert split_points == {4: 1, 11: 2, 11 + len(broken): 3}


def test_record_larger_than_split_size_is_read_intact(spark, tmp_path):
    records = ["before", '"' + "line\n" * 100_000 + '"', "after"]
    inbox = create_inbox(tmp_path, {"a.csv": "\n".join(["x", *records]).encode()})
    records_df = read_records(
        inspect_files(spark, list_inbox_files([inbox]), piece_bytes=10)
    )
    assert collect_sorted_rows(records_df, "registro_id", "texto") == list(
        enumerate(records, start=1)
    )


def test_large_file_is_read_in_parallel(spark, tmp_path):
    records = [f'{number};"line\nbreak, ñ"' for number in range(5000)]
    inbox = create_inbox(
        tmp_path, {"a.csv": "\n".join(["x;y", *records]).encode()}, delimiter=";"
    )
    records_df = read_records(
        inspect_files(spark, list_inbox_files([inbox]), piece_bytes=500)
    )
    assert collect_sorted_rows(records_df, "registro_id", "texto") == list(
        enumerate(records, start=1)
    )
    assert (
        largest_partition_share(records_df) < 2 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1", "cp1252"])
def test_reads_supported_encodings_with_crlf_line_endings(spark, tmp_path, encoding):
    data = 'CÉDULA\r\n"ñ\r\nñ"\r\n\r\n'.encode(encoding)
    inbox = create_inbox(tmp_path, {"a.csv": data}, encoding=encoding)
    files_df = inspect_files(spark, list_inbox_files([inbox]))
    assert collect_sorted_rows(files_df, "encabezado") == [("CÉDULA",)]
    assert collect_sorted_rows(read_records(files_df), "texto") == [
        ("",),
        ('"ñ\r\nñ"',),
    ]


def test_undecodable_bytes_yield_null_record(spark, tmp_path):
    files_df = inspect_files(
        spark, list_inbox_files([create_inbox(tmp_path, {"a.csv": b"x\na\n\xf1\n"})])
    )
    assert collect_sorted_rows(read_records(files_df), "registro_id", "texto") == [
        (1, "a"),
        (2, None),
    ]


def test_file_modified_after_hashing_yields_null_record(spark, tmp_path):
    files_df = inspect_files(
        spark, list_inbox_files([create_inbox(tmp_path, {"a.csv": b"x\n1\n"})])
    )
    materialized_df = spark.createDataFrame(files_df.toArrow())
    create_inbox(tmp_path, {"a.csv": b"x\n2\n3\n"})
    assert collect_sorted_rows(read_records(materialized_df), "texto") == [(None,)]


def test_rejects_encodings_with_non_ascii_line_endings():
    with pytest.raises(ValueError, match="utf-16"):
        Inbox("E1", "inbox", "*.csv", encoding="utf-16")
