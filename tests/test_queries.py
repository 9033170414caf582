"""Tests for warehouse queries against their reference SQL on supplied, edge-case and empty data."""

from pathlib import Path

import pytest

from changewright.queries import flatten, flatten_sql
from changewright.queries.catalog import all_queries, get_reference_sql
from tests.support import assert_matches_sql, to_multiset, physical_plan, fetch_sql_rows
from tests.warehouses import write_empty_warehouse, write_edge_case_warehouse

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture(scope="module")
def odd_warehouse(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_warehouse(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_warehouse(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_warehouse(data_dir)
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_supplied_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_reference_sql(QUERIES[name]))
    plan = physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, odd_warehouse, split_hot_keys, name
):
    result_df = QUERIES[name](spark, odd_warehouse)
    assert_matches_sql(result_df, odd_warehouse, get_reference_sql(QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_data(spark, empty_warehouse, name):
    result_df = QUERIES[name](spark, empty_warehouse)
    assert_matches_sql(result_df, empty_warehouse, get_reference_sql(QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_edge_cases_and_empty_data(
    spark, odd_warehouse, empty_warehouse, name
):
    edge_case_df = QUERIES[name](spark, odd_warehouse)
    empty_input_df = QUERIES[name](spark, empty_warehouse)
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert len(edge_case_df.collect()) >= max(len(empty_input_df.collect()), 1)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []


def test_preview_returns_twenty_complete_records(spark, odd_warehouse):
    preview_rows = to_multiset(flatten.preview_records(spark, odd_warehouse))
    assert preview_rows.total() == 20
    assert preview_rows <= to_multiset(
        fetch_sql_rows(odd_warehouse, flatten_sql.FLATTEN_JOB_SQL)
    )
