"""Tests for loading staged data into the star schema."""

from contextlib import suppress
from decimal import Decimal

import pytest

from duebook.functions.ordering import LoadOrder
from duebook.model import (
    CLIENT,
    COMPANY,
    CONTRACT,
    DIMENSIONS,
    FACT,
    SLICE_COLUMNS,
    STAGING,
    TEAM,
)
from duebook.operators.dimensions import merge_dimension
from duebook.operators.star import Star, with_surrogate_keys
from duebook.plans.core_load import load_staged, rebuild_star
from duebook.queries import dimensions
from duebook.sizing import SHUFFLE_PARTITIONS_SETTING
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Warehouse, open_tables
from tests.awkward import generate_edge_case_tables
from tests.one_by_one import ReferenceWarehouse
from tests.support import (
    arrow_table,
    day,
    write_export,
    create_df,
    largest_partition_share,
    collect_sorted_rows,
    staging_row,
)


def run_dimension_merge(
    spark, dimension, existing_rows: list[dict], staged_rows: list[dict]
):
    input_dfs = create_df(spark, dimension, existing_rows), create_df(
        spark, STAGING, staged_rows
    )
    return merge_dimension(*input_dfs, dimension, LoadOrder.by_slice())


@pytest.mark.parametrize(("job", "seed"), [(load_staged, 5), (rebuild_star, 6)])
def test_batch_load_matches_sequential_reference(spark, warehouse, job, seed):
    rows = generate_edge_case_tables(seed)[STAGING]
    reference = ReferenceWarehouse()
    for row in arrow_table(STAGING, rows).to_pylist():
        reference.staging.setdefault((row["fecha_carga"], row["empresa"]), []).append(
            row
        )
    for slice_key in sorted(reference.staging):
        with suppress(ValueError):
            reference.load_slice(*slice_key)

    warehouse.replace(STAGING, create_df(spark, STAGING, rows))
    rejected_df = job(warehouse).where("fallo IS NOT NULL")
    assert (
        collect_sorted_rows(rejected_df, *SLICE_COLUMNS)
        == sorted(reference.staging.keys() - reference.fact.keys())
        != []
    )
    reference.assert_equal(warehouse)


def test_load_preserves_existing_keys_and_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse.trial(spark, awkward_dir)
    load_staged(warehouse)
    for dimension in DIMENSIONS:
        before, after = (
            collect_sorted_rows(
                tables.read(dimension), dimension.key, dimension.natural_key
            )
            for tables in (open_tables(spark, awkward_dir), warehouse)
        )
        assert after[: len(before)] == before
        assert len(before) < len(after) == len(dict(after))

    snapshot = [
        collect_sorted_rows(warehouse.read(table)) for table in (FACT, *DIMENSIONS)
    ]
    load_staged(warehouse)
    assert [
        collect_sorted_rows(warehouse.read(table)) for table in (FACT, *DIMENSIONS)
    ] == snapshot


def test_new_surrogate_keys_are_contiguous_across_partitions(
    spark, settings, as_if_large
):
    settings({SHUFFLE_PARTITIONS_SETTING: 40})
    clients_df, keys = create_df(spark, CLIENT, []), []
    for size in (100, 130, 131):
        staging_df = create_df(
            spark,
            STAGING,
            [staging_row(1, "A", "1", cedula=str(n)) for n in range(size)],
        )
        clients_df = materialize(
            merge_dimension(clients_df, staging_df, CLIENT, LoadOrder.by_slice())
        )
        previous_keys, keys = keys, collect_sorted_rows(
            clients_df, CLIENT.key, "cedula"
        )
        assert keys[: len(previous_keys)] == previous_keys
        assert [key - keys[0][0] for key, _ in keys] == list(range(size))


def test_new_members_do_not_reuse_orphaned_foreign_keys(spark, tmp_path):
    orphaned_rows = [
        {
            "fecha_carga": day(1),
            "empresa_key": key,
            "contrato_key": 1,
            "numero_contrato": "orphan",
        }
        for key in range(2, 12)
    ]
    tables = {COMPANY: [{"empresa_key": 1, "empresa": "A"}], FACT: orphaned_rows}
    warehouse = Warehouse.trial(
        spark, write_export(tmp_path, tables | {STAGING: [staging_row(2, "B", "1")]})
    )
    load_staged(warehouse)
    assert collect_sorted_rows(
        Star.of(warehouse).rows(), "empresa", "numero_contrato"
    ) == [("B", "1")]


def test_load_filters_by_company_and_day(spark, warehouse):
    rows = [
        staging_row(1, "A", "1", costo="2.5"),
        staging_row(1, "B", "2"),
        staging_row(2, "A", "3"),
    ]
    warehouse.replace(STAGING, create_df(spark, STAGING, rows))
    assert collect_sorted_rows(load_staged(warehouse, "A", day(1))) == [
        (day(1), "A", 1, None)
    ]
    assert collect_sorted_rows(warehouse.read(FACT), "numero_contrato", "costo") == [
        ("1", Decimal("2.5"))
    ]


def test_latest_slice_overwrites_client_attributes_even_with_null(spark):
    rows = [
        staging_row(1, "E2", "1", cedula="c", nombre_cliente="earlier day"),
        staging_row(
            2, "E1", "2", cedula="c", nombre_cliente="earlier company", telefono_ref="2"
        ),
        staging_row(
            2, "E10", None, cedula="c", nombre_cliente="a row without a contract"
        ),
        staging_row(2, "E10", "4", cedula="c", nombre_cliente="a later contract"),
        staging_row(2, "E10", "3", cedula="c", nombre_cliente="deciding"),
    ]
    clients_df = run_dimension_merge(
        spark, CLIENT, [{"cliente_key": 5, "cedula": "c", "telefono_ref": "1"}], rows
    )
    assert collect_sorted_rows(
        clients_df, CLIENT.key, "nombre_cliente", "telefono_ref"
    ) == [(5, "deciding", None)]


def test_contract_keeps_first_sale_date_and_latest_group(spark):
    rows = [
        staging_row(
            day_number, company, contract, fecha_venta=str(day(day_number)), grupo=group
        )
        for day_number, company, group in [(1, "B", "first"), (2, "A", "last")]
        for contract in ("new", "stored")
    ]
    contracts_df = run_dimension_merge(
        spark, CONTRACT, [{"contrato_key": 1, "numero_contrato": "stored"}], rows
    )
    assert collect_sorted_rows(
        contracts_df, "numero_contrato", "fecha_venta", "grupo"
    ) == [
        ("new", day(1), "last"),
        ("stored", None, "last"),
    ]


def test_keeps_first_team_on_hash_collision(spark):
    rows = [
        staging_row(2, "A", "1", vendedor=None),
        staging_row(1, "A", "1", vendedor=""),
    ]
    assert collect_sorted_rows(
        run_dimension_merge(spark, TEAM, [], rows), "vendedor"
    ) == [("",)]


def test_duplicate_natural_key_does_not_cause_join_fanout(spark, tmp_path):
    tables = {
        dimension: [{dimension.key: key, dimension.natural_key: "x"} for key in (1, 2)]
        for dimension in DIMENSIONS
    }
    staging_df = create_df(spark, STAGING, [staging_row(1, "x", "x", cedula="x")])
    keyed_df = with_surrogate_keys(
        staging_df, open_tables(spark, write_export(tmp_path, tables))
    )
    assert collect_sorted_rows(keyed_df, CLIENT.key, CONTRACT.key) == [(1, 1)]


def test_key_lookup_distributes_skewed_rows_across_partitions(
    spark, tmp_path, as_if_large
):
    natural_keys = [str(number) for number in range(500)]
    tables = {
        d: [{d.key: int(key), d.natural_key: key} for key in natural_keys]
        for d in DIMENSIONS
    }
    key_expr = "string(if(id % 3 = 0, 7, id % 500))"
    string_exprs = (
        f"{key_expr} AS {column}"
        for column, dtype in STAGING.types.items()
        if dtype == "string"
    )
    staging_df = spark.range(0, 30_000, 1, 60).selectExpr(
        "DATE '2025-05-01' AS fecha_carga", *string_exprs
    )
    keyed_df = with_surrogate_keys(
        staging_df, open_tables(spark, write_export(tmp_path, tables))
    )
    assert largest_partition_share(keyed_df) < 0.3
    assert keyed_df.where("string(cliente_key) = cedula").count() == 30_000


def test_combined_teams_have_distinct_positive_keys(spark, awkward_dir, as_if_large):
    keys = collect_sorted_rows(
        dimensions.combined_team_dim(spark, awkward_dir), "gestor_key"
    )
    assert keys[0] > (0,) and len(set(keys)) == len(keys)
