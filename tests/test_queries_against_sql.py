"""Compare every query that has an exact result with its DuckDB SQL equivalent."""

import re
from importlib import import_module
from pathlib import Path

import pytest

from duebook.queries import dimensions_sql, loads_sql, streams_sql
from duebook.queries.catalog import discover_queries
from tests.support import assert_results_equal, run_sql

QUERIES = discover_queries()

# Queries with a nondeterministic column, mapped to (SQL for the other columns, column to exclude).
PARTLY_DETERMINISTIC_QUERIES = {
    "upsert_client_dim": (dimensions_sql.MERGED_CLIENTS, "cliente_key"),
    "upsert_device_dim": (dimensions_sql.MERGED_DEVICES, "dispositivo_key"),
    "upsert_contract_dim": (dimensions_sql.MERGED_CONTRACTS, "contrato_key"),
    "insert_officer_dim": (dimensions_sql.MERGED_TEAMS, "oficial_credito_key"),
    "insert_company_distributor_dims": (
        dimensions_sql.MERGED_COMPANIES_AND_DISTRIBUTORS,
        "clave",
    ),
    "combined_team_dim": (dimensions_sql.COMBINED_TEAMS, "gestor_key"),
    "run_log_append": (loads_sql.ADDED_RUNS, "error_msg"),
    "failed_load_diagnosis": (loads_sql.FAULTS_OF_FAILED_FILES, "error_msg"),
    "stream_client_upsert": (streams_sql.STREAMED_CLIENTS, "cliente_key"),
}
# Approximations and models; their accuracy is tested separately.
APPROXIMATE_QUERIES = [
    "approx_arrears_quantiles",
    "approx_distinct_clients",
    "arrears_prediction",
    "client_scoring",
]

parametrize_exact_queries = pytest.mark.parametrize(
    "name", [n for n in QUERIES if n not in APPROXIMATE_QUERIES]
)


def check(spark, name: str, data_dir) -> int:
    """Assert that a query's result matches its reference SQL and return the row count."""
    query = QUERIES[name]
    sql_module = import_module(f"{query.__module__}_sql")
    sql, *excluded_columns = PARTLY_DETERMINISTIC_QUERIES.get(name) or [
        getattr(sql_module, name.upper())
    ]
    expected = run_sql(data_dir, sql)
    assert_results_equal(query(spark, str(data_dir)).drop(*excluded_columns), expected)
    return expected.num_rows


@parametrize_exact_queries
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert check(spark, name, data_dir / "sf0.01") > 0


@parametrize_exact_queries
def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    spark, awkward_dir, as_if_large, name
):
    assert check(spark, name, awkward_dir) > 0


@parametrize_exact_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == QUERIES.keys()
