"""Building small inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.operators import skew
from clickledger.schemas import RAW_EVENTS, TABLE_SCHEMAS
from clickledger.sources.files import stream_parquet

BASE_TIME = datetime(2025, 4, 1, 12, tzinfo=UTC)

_SQL_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def splitting_small_keys(spark: SparkSession) -> Iterator[None]:
    """Treat small inputs like large ones: split their hot keys, and broadcast no join side."""
    with (
        mock.patch.multiple(skew, ROWS_PER_DRAW=2, MIN_HOT_DRAWS=2, DRAWS_PER_PIECE=1),
        changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


def timestamp_at(seconds: float = 0, **later: float) -> datetime:
    """A time relative to ``START``."""
    return BASE_TIME + timedelta(seconds=seconds, **later)


def event(event_type: str | None, time: datetime | None, **fields: object) -> dict:
    return {"event_type": event_type, "event_timestamp": time, **fields}


def message(event_type: str, time: datetime, **fields: object) -> dict:
    """A row of the event log as a sender writes it."""
    written = time.replace(tzinfo=None).isoformat(timespec="microseconds")
    return {
        "payload": json.dumps(
            {"event_type": event_type, "event_timestamp": written, **fields}
        )
    }


def with_log_columns(rows: list[dict], first_offset: int = 0) -> list[dict]:
    """``rows`` with the log columns that they do not set themselves."""
    return [
        {"log_offset": offset, "source_partition": 0, "arrived_at": BASE_TIME} | row
        for offset, row in enumerate(rows, first_offset)
    ]


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: list[dict], schema: StructType = RAW_EVENTS
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(with_log_columns(rows), schema), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """A data folder with all standard tables; those not given are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = with_log_columns(tables.get(name, []))
        pq.write_table(to_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


class FileBackedLog:
    """A folder that stands in for one of the standard logs and gets a file per delivery."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self.spark = spark
        self.schema = TABLE_SCHEMAS[table]
        self.folder = folder / table
        self.folder.mkdir()
        self._delivered = 0

    def deliver(self, rows: list[dict]) -> DataFrame:
        """Add ``rows``, and return the whole log as a stream."""
        table = to_arrow_table(with_log_columns(rows, self._delivered), self.schema)
        unfinished = self.folder / "_unfinished"
        pq.write_table(table, unfinished)
        unfinished.rename(self.folder / f"{self._delivered}.parquet")
        self._delivered += len(rows)
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, str(self.folder), self.schema)


def stored_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(result: DataFrame) -> list[dict]:
    """The rows of ``result``, with times that know their zone."""
    return result.toArrow().to_pylist()


def collect_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """The rows of ``result``, or some of their columns, in a fixed order."""
    rows = collect_dicts(result.select(*columns) if columns else result)
    return _sort_rows(tuple(row.values()) for row in rows)


def run_duckdb_query(
    data_dir: Path | str, text: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Column names and types, and the rows, that DuckDB gives for ``text`` over a data folder."""
    with duckdb.connect() as database:
        for name in TABLE_SCHEMAS:
            database.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        described = database.execute(f"DESCRIBE {text}").fetchall()
        columns = [(name, _SQL_TYPES.get(kind, kind)) for name, kind, *_ in described]
        return columns, database.execute(text).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: Path | str, text: str) -> None:
    columns, expected = run_duckdb_query(data_dir, text)
    assert result.dtypes == columns
    assert_same_rows(collect_tuples(result), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets, up to the rounding that the order of a floating-point sum causes."""
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"\n{got}\nis not\n{wanted}"
    assert len(actual) == len(expected)


def run_checks_concurrently(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Check the queries of the selected tests several at a time, as one leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_rows(rows) -> list[tuple]:
    def in_utc(value):
        if not isinstance(value, datetime):
            return value
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)

    def exact_columns_first(row):
        floats = [value for value in row if isinstance(value, float)]
        others = [(0, 0) if v is None or isinstance(v, float) else (1, v) for v in row]
        return others, floats

    return sorted((tuple(map(in_utc, row)) for row in rows), key=exact_columns_first)
