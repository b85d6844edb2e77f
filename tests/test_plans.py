"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from duebook.queries.catalog import discover_queries
from tests.support import day, executed_plan, count_spark_jobs


@pytest.fixture
def query(spark, awkward_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    return lambda name: discover_queries()[name](spark, awkward_dir)


def fact_scan(plan: str) -> str:
    (scan,) = (line for line in plan.splitlines() if "fact_snapshot" in line)
    return scan


def test_report_prunes_unused_columns(query):
    read_schema = fact_scan(executed_plan(query("day_state_counts"))).partition(
        "ReadSchema: struct"
    )[2]
    assert re.findall(r"(\w+):", read_schema) == ["empresa_key", "dias_impago"]


def test_detail_view_pushes_down_date_filter(query):
    plan = executed_plan(query("detail_view").where(f"fecha_carga = '{day(2)}'"))
    assert f"EqualTo(fecha_carga,{day(2)})" in fact_scan(plan)
    assert "Exchange hashpartitioning" not in plan


def test_detail_view_stays_lazy_with_large_dimensions(spark, query, as_if_large):
    initial_job_count = count_spark_jobs(spark)
    detail_df = query("detail_view")
    assert count_spark_jobs(spark) == initial_job_count
    plan = executed_plan(detail_df.where(f"fecha_carga = '{day(2)}'"))
    assert f"EqualTo(fecha_carga,{day(2)})" in fact_scan(plan)


@pytest.mark.parametrize(
    "name", ["client_exposure", "top_distributors", "monthly_roll_rates"]
)
def test_reports_push_down_date_filters(query, name):
    assert re.search(
        r"(In|EqualTo)\(fecha_carga", fact_scan(executed_plan(query(name)))
    )


@pytest.mark.parametrize(
    "name",
    [
        "class_distribution",
        "quality_profile",
        "contract_daily_history",
        "arrears_spells",
    ],
)
def test_query_uses_single_shuffle(query, name):
    assert executed_plan(query(name)).count("Exchange hashpartitioning") == 1


def test_records_are_split_once_without_python_udfs(query):
    records_plan = executed_plan(query("parse_european_numbers")).partition(
        "BroadcastHashJoin"
    )[0]
    assert records_plan.count("split(texto") == 1
    assert "Python" not in records_plan
