"""Tests comparing each named query with its reference SQL."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from clickledger.plans import all_plans, reference_sql
from tests.support import (
    assert_matches_sql,
    run_checks_concurrently,
    get_physical_plan,
    splitting_small_keys,
    write_tables,
)

PLANS = all_plans()
PLANS_WITH_SQL = [name for name in PLANS if reference_sql(name)]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS)


def assert_plan_matches_sql(spark, name: str, data_dir: str) -> None:
    result = PLANS[name](spark, data_dir)
    if name in PLANS_WITH_SQL:
        assert_matches_sql(result, data_dir, reference_sql(name))
    assert_scalable(result)


@pytest.fixture(scope="module")
def sample_checks(request, spark, data_root):
    return run_checks_concurrently(
        request,
        lambda name: assert_plan_matches_sql(spark, name, str(data_root / "sf0.01")),
    )


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    """Check queries on edge-case data, including plans of intermediate and micro-batch writes."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        original_write(writer, path)

    with splitting_small_keys(spark), mock.patch.object(
        DataFrameWriter, "parquet", check_and_write
    ):
        return run_checks_concurrently(
            request, lambda name: assert_plan_matches_sql(spark, name, awkward_dir)
        )


@pytest.fixture(scope="module")
def empty_checks(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def check(name: str) -> None:
        if name in PLANS_WITH_SQL:
            assert_plan_matches_sql(spark, name, data_dir)
        else:
            expected_count = 7 * 24 if name == "revenue_forecast" else 0
            assert PLANS[name](spark, data_dir).count() == expected_count

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_query_matches_reference_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", PLANS)
def test_query_is_scalable_and_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    awkward_checks, name
):
    awkward_checks[name].result()


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in PLANS if f"| `{name}` |" not in readme] == []
