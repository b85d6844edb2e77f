"""Tests for partition and table overwrites, and read isolation during writes."""

from datetime import date
from pathlib import Path

import pytest

from duebook.model import COMPANY, STAGING
from duebook.sources.folders import Folder
from duebook.sources.scratch import SHARED_FOLDER_SETTING, materialize
from duebook.sources.warehouse import IncompleteCommitError, Warehouse, open_tables
from tests.support import (
    inject_failure,
    day,
    executed_plan,
    write_export,
    create_df,
    collect_sorted_rows,
    staging_row,
)


def write_slice(
    warehouse: Warehouse, day_number: int, company: str, *contract_ids: str
):
    df = create_df(
        warehouse.spark,
        STAGING,
        [staging_row(day_number, company, contract_id) for contract_id in contract_ids],
    )
    return warehouse.write(STAGING, df, [(day(day_number), company)])


def contracts(tables) -> list[str]:
    return [
        contract_id
        for (contract_id,) in collect_sorted_rows(
            tables.read(STAGING), "numero_contrato"
        )
    ]


def test_overwriting_or_clearing_partition_leaves_others_unchanged(spark, warehouse):
    rows = [
        staging_row(1, "A", "a1"),
        staging_row(1, "B", "b1"),
        staging_row(2, "A", "a2"),
    ]
    warehouse.replace(STAGING, create_df(spark, STAGING, rows))
    warehouse.install(write_slice(warehouse, 1, "A", "x", "y"))
    assert contracts(warehouse) == ["a2", "b1", "x", "y"]
    warehouse.install(
        write_slice(warehouse, 1, "A", "z"), write_slice(warehouse, 1, "B")
    )
    assert contracts(Warehouse(spark, warehouse.root)) == ["a2", "z"]


def test_company_names_round_trip_through_partition_paths(spark, tmp_path):
    names = [
        "",
        "".join(map(chr, range(1, 65))),
        "007",
        "7",
        "[\\]^_`{|}~\x7f",
        "a/b=%2F",
        "Ñ *",
    ]
    source_dir = write_export(
        tmp_path, {STAGING: [staging_row(1, name, "old") for name in names]}
    )
    sandbox = Warehouse.trial(spark, source_dir)
    for _ in range(2):
        sandbox.install(*(write_slice(sandbox, 1, name, "c") for name in names))
    assert collect_sorted_rows(sandbox.read(STAGING), "empresa") == [
        (name,) for name in names
    ]


def test_staged_write_is_visible_only_after_commit(spark, warehouse):
    warehouse.install(write_slice(warehouse, 1, "A", "old"))
    staged_write = write_slice(warehouse, 1, "A", "new")
    assert contracts(open_tables(spark, warehouse.root)) == ["old"]
    warehouse.install(staged_write)
    assert contracts(open_tables(spark, warehouse.root)) == ["new"]


@pytest.mark.parametrize("moves", range(6))
def test_commit_is_atomic_when_interrupted_between_moves(
    spark, warehouse, monkeypatch, moves
):
    warehouse.replace(
        STAGING,
        create_df(spark, STAGING, [staging_row(1, company, "old") for company in "AB"]),
    )
    staged_writes = write_slice(warehouse, 1, "A", "new"), write_slice(
        warehouse, 1, "B"
    )
    inject_failure(monkeypatch, Folder, "move", moves, OSError("power cut"))
    with pytest.raises(OSError, match="power cut"):
        warehouse.install(*staged_writes)
    if moves:
        with pytest.raises(IncompleteCommitError):
            open_tables(spark, warehouse.root)
    assert contracts(Warehouse(spark, warehouse.root)) == (
        ["new"] if moves else ["old", "old"]
    )


def test_source_tables_are_read_but_never_modified(spark, tmp_path):
    source_dir = write_export(
        tmp_path / "origin",
        {STAGING: [staging_row(1, "A", "a"), staging_row(1, "B", "b")]},
    )
    original_contents = {path: path.read_bytes() for path in Path(source_dir).iterdir()}
    sandbox = Warehouse.trial(spark, source_dir)
    sandbox.install(write_slice(sandbox, 1, "A", "x"))
    assert (
        contracts(sandbox)
        == contracts(Warehouse.trial(spark, sandbox.root))
        == ["b", "x"]
    )
    assert {
        path: path.read_bytes() for path in Path(source_dir).iterdir()
    } == original_contents

    seeded_warehouse = Warehouse.create(spark, str(tmp_path / "started"), source_dir)
    parquet_df = spark.read.parquet(seeded_warehouse.location(STAGING))
    assert collect_sorted_rows(parquet_df, "numero_contrato") == [("a",), ("b",)]


def test_partition_with_mistyped_year_leaves_table_readable(spark, tmp_path):
    sandbox = Warehouse.trial(
        spark, write_export(tmp_path, {STAGING: [staging_row(1, "A", "a")]})
    )
    mistyped_day_offset = (date(225, 5, 1) - day(0)).days
    for contract_id in ("first", "second"):
        sandbox.install(write_slice(sandbox, mistyped_day_offset, "A", contract_id))
    assert contracts(sandbox) == ["a", "second"]


def test_overwritten_and_uncommitted_data_is_retained_and_listed_as_unused(
    spark, warehouse
):
    for contract_id in ("replaced", "current"):
        warehouse.install(write_slice(warehouse, 1, "A", contract_id))
    write_slice(warehouse, 1, "A", "abandoned")
    unused_df = spark.read.parquet(
        *warehouse.unused_folders(), recursiveFileLookup=True
    )
    assert collect_sorted_rows(unused_df, "numero_contrato") == [
        ("abandoned",),
        ("replaced",),
    ]


def test_filtered_read_uses_partition_pruning(warehouse):
    for day_number, company in [(1, "A"), (1, "B"), (2, "A")]:
        warehouse.install(write_slice(warehouse, day_number, company, "c"))
    predicate = f"empresa = 'A' AND fecha_carga = '{day(1)}'"
    plan = executed_plan(warehouse.read(STAGING).where(predicate))
    partition_filters = plan.partition("PartitionFilters: [")[2].partition(
        "PushedFilters"
    )[0]
    assert "empresa" in partition_filters and "fecha_carga" in partition_filters


def test_invalid_operations_raise_errors(spark, warehouse, tmp_path):
    assert warehouse.read(COMPANY).collect() == []
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse.root)
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ValueError, match="outside of the given slices"):
        warehouse.write(
            STAGING,
            create_df(spark, STAGING, [staging_row(1, "A", "a")]),
            [(day(2), "A")],
        )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_dir.removeprefix("file:") in path for path in files)
