"""Tests for publishing tables and archiving old months."""

import pytest

from duebook.model import CLIENT, FACT, NAME_COLUMNS, STAGING
from duebook.operators.star import Star
from duebook.plans.archive import ArchiveMismatchError, archive_months, to_archive_table
from duebook.plans.publish import publish, publish_view
from duebook.reports.detail import (
    DETAIL,
    MASKED_DETAIL,
    contract_detail,
    get_latest_detail,
)
from duebook.sources.warehouse import Warehouse, no_rows, open_tables
from tests.support import (
    day,
    files_under,
    create_df,
    sort_rows,
    collect_sorted_rows,
    staging_row,
)


@pytest.fixture
def trial(spark, awkward_dir) -> Warehouse:
    return Warehouse.trial(spark, awkward_dir)


def test_detail_view_matches_published_table(spark, trial):
    publish_view(Star.of(trial), DETAIL)
    (published_df,) = publish(trial, DETAIL)
    assert (
        collect_sorted_rows(published_df)
        == collect_sorted_rows(spark.table(DETAIL.name))
        != []
    )


def test_publishing_one_day_preserves_other_partitions(spark, trial):
    date_filter = f"fecha_carga = '{day(2)}'"
    rows_before = collect_sorted_rows(
        publish(trial, MASKED_DETAIL)[0].where(f"NOT {date_filter}")
    )
    trial.replace(CLIENT, no_rows(spark, CLIENT))
    (republished_df,) = publish(trial, MASKED_DETAIL, days=[day(2)])
    assert (
        collect_sorted_rows(republished_df.where(f"NOT {date_filter}")) == rows_before
    )
    assert set(collect_sorted_rows(republished_df.where(date_filter), "cedula")) == {
        (None,)
    }
    assert not set(republished_df.columns) & set(NAME_COLUMNS)


def test_latest_detail_returns_full_history_when_limit_exceeds_row_count(trial):
    star = Star.of(trial)
    assert collect_sorted_rows(
        get_latest_detail(star, limit=10_000)
    ) == collect_sorted_rows(contract_detail(star))


def test_union_of_archived_and_live_rows_matches_input(
    spark, awkward_dir, trial, warehouse
):
    archived_counts = archive_months(trial, warehouse)
    assert archive_months(trial, warehouse) == {}
    for table in (STAGING, FACT):
        archived_rows = collect_sorted_rows(
            warehouse.read(to_archive_table(table)).drop("mes")
        )
        live_rows = collect_sorted_rows(trial.read(table))
        assert sort_rows(archived_rows + live_rows) == collect_sorted_rows(
            open_tables(spark, awkward_dir).read(table)
        )
        assert archived_rows[-1][0] < day(1) <= live_rows[0][0]
        assert archived_counts[table.name] == len(archived_rows)


def test_redelivered_day_overwrites_archived_copy(spark, warehouse):
    archive = Warehouse.trial(spark)
    for old_rows in (
        [staging_row(0, "A", "first"), staging_row(0, "B", "other")],
        [staging_row(0, "A", "again")],
    ):
        warehouse.replace(
            STAGING, create_df(spark, STAGING, [*old_rows, staging_row(1, "A", "live")])
        )
        archive_months(warehouse, archive)
    assert collect_sorted_rows(
        archive.read(to_archive_table(STAGING)), "numero_contrato"
    ) == [("again",), ("other",)]
    assert collect_sorted_rows(warehouse.read(STAGING), "numero_contrato") == [
        ("live",)
    ]


def test_archived_source_files_are_eligible_for_cleanup(spark, warehouse):
    warehouse.replace(
        STAGING, create_df(spark, STAGING, [staging_row(n, "A", "c") for n in (0, 1)])
    )
    archive_months(warehouse, Warehouse.trial(spark))
    folders = warehouse.location(STAGING), *warehouse.unused_folders()
    (live_file,), (unused_file,) = map(files_under, folders)
    assert str(day(1)) in str(live_file) and str(day(0)) in str(unused_file)


def test_incomplete_archive_copy_leaves_source_unchanged(
    spark, trial, warehouse, monkeypatch
):
    original_write = warehouse.write
    monkeypatch.setattr(
        warehouse,
        "write",
        lambda table, df, keys: original_write(table, df.limit(3), keys),
    )
    with pytest.raises(ArchiveMismatchError):
        archive_months(trial, warehouse)
    assert not any(
        store.slices(table) for store in (trial, warehouse) for table in (STAGING, FACT)
    )
    assert not warehouse.holds(STAGING) and not warehouse.holds(FACT)
