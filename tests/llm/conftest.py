from unittest import mock

import duckdb
import pytest

from clickledger.llm import census, frames
from clickledger.llm.queries import get_reference_sql
from clickledger.llm.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    stored_rows,
    collect_tuples,
)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")}


@pytest.fixture
def as_if_large(eager_splitting):
    """Take the paths that large inputs take: no broadcasts, and common tokens spread out."""
    with (
        mock.patch.object(frames, "MAX_BROADCAST_VALUES", -1),
        mock.patch.multiple(census, DOCUMENTS_PER_DRAW=2, MIN_COMMON_DRAWS=3),
    ):
        yield


@pytest.fixture
def assert_native():
    """Check that a result, and every table that was written for it, needed no Python in a task."""
    plans, write = [], frames.materialize

    def recording(rows):
        plans.append(get_physical_plan(rows))
        return write(rows)

    def check(result):
        for plan in (*plans, get_physical_plan(result)):
            for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop"):
                assert node not in plan

    with mock.patch.object(frames, "materialize", recording):
        yield check


@pytest.fixture
def assert_matches_its_sql(spark):
    def check(query, data_dir):
        with duckdb.connect() as database:
            for name in SCHEMAS:
                database.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
            stated = database.sql(get_reference_sql(query.__name__))
            result = query(spark, str(data_dir))
            assert result.columns == stated.columns
            assert_same_rows(collect_tuples(result), stated.fetchall())

    return check
