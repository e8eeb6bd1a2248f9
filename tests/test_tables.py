"""Tests for batched table commits, shared storage and Kafka record conversion."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickledger.operators.graphs import connected_components
from clickledger.plans import dashboard
from clickledger.schemas import LONG, RESULT_MESSAGES, STRING, schema_of
from clickledger.session import (
    CHECKPOINT_DIR,
    materialize,
    new_workspace,
    releasing,
    shared_folder,
)
from clickledger.sources import kafka
from clickledger.sources.tables import AppendTable, KeyedTable, KeySet, SnapshotTable
from tests.support import timestamp_at, frame, get_physical_plan, collect_tuples

SCHEMA = schema_of(key=STRING, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(
        spark, [{"key": k, "value": v} for k, v in pairs], SCHEMA
    )


def test_commit_ignores_duplicate_batch_id(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_tuples(table.read()) == []
    assert table.commit(rows(("a", 1)), 0)
    assert not table.commit(rows(("a", 2)), 0)
    assert table.commit(rows(("a", 1)), 1)
    assert collect_tuples(table.read()) == [("a", 1), ("a", 1)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1)))
    failing_col = F.when(F.col("id") == 7, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).select(F.lit("b").alias("key"), failing_col.alias("value"))
        )
    assert collect_tuples(table.read()) == [("a", 1)]
    table.replace(rows(("c", 3)))
    assert collect_tuples(table.read()) == [("c", 3)]


def test_writer_expires_only_its_own_snapshots(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "RETAINED", 1)
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(rows(("earlier run", 0)))
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for value in (1, 2, 3):
        table.replace(rows(("this run", value)))
    assert table.batch_ids() == [0, 3]


@pytest.mark.parametrize("compact_every", [2, 32])
def test_upsert_keeps_latest_row_per_key(spark, tmp_path, rows, compact_every):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=compact_every
    )
    batches = [{"a": 1, None: 1, "b": 1}, {None: 2}, {}, {"a": None, "c": 4}, {"c": 5}]
    expected = {}
    for batch_id, batch in enumerate(batches):
        table.commit(rows(*batch.items()), batch_id)
        expected.update(batch)
        assert sorted(collect_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert collect_tuples(table.read_before(2)) == [(None, 2), ("a", 1), ("b", 1)]
    assert table.changelog().count() == 7


def test_table_without_history_retains_only_recent_batches(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=2, keep_history=False
    )
    for batch_id in range(5):
        table.commit(rows((str(batch_id), batch_id)), batch_id)
    assert table.batch_ids() == [2, 3, 4]
    assert collect_tuples(table.read()) == [
        (str(batch_id), batch_id) for batch_id in range(5)
    ]


def test_upsert_rejects_gap_in_batch_ids(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="lacks batch 0"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).commit(rows(("a", 1)), 1)


def test_table_rejects_schema_mismatch(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(ValueError, match="another schema"):
        AppendTable(spark, str(tmp_path), schema_of(key=STRING))


def test_workspaces_are_unique_and_under_configured_directory(spark):
    first_path = new_workspace(spark, "job")
    second_path = new_workspace(spark, "job")
    assert first_path != second_path
    assert Path(first_path).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR, None) or shared_folder(spark)
    )


def test_materialized_rows_are_read_from_shared_storage(spark):
    materialized_df = materialize(
        spark.range(100).select(F.expr("uuid()").alias("drawn"))
    )
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert "uuid" not in get_physical_plan(materialized_df)
    assert materialized_df.distinct().count() == 100


def list_intermediate_paths(spark) -> set[Path]:
    return set(
        Path(shared_folder(spark).removeprefix("file:")).glob(
            "clickledger/intermediate-*"
        )
    )


def test_connected_components_retains_only_final_output(spark):
    paths_before = list_intermediate_paths(spark)
    connected_components(spark.range(16).selectExpr("id AS src", "id + 1 AS dst"))
    assert len(list_intermediate_paths(spark) - paths_before) == 1


def test_dashboard_panels_leave_no_intermediate_files(spark, awkward_dir):
    paths_before = list_intermediate_paths(spark)
    assert collect_tuples(dashboard.revenue_trend(spark, awkward_dir))
    assert collect_tuples(dashboard.revenue_by_category(spark, awkward_dir))
    with releasing():
        assert collect_tuples(dashboard.product_performance(spark, awkward_dir))
    assert list_intermediate_paths(spark) == paths_before


def test_key_set_lookup_does_not_shuffle_stored_keys(spark, tmp_path, rows, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    KeySet(spark, str(tmp_path), SCHEMA).commit(
        rows(*(("a", n) for n in range(0, 50, 2))), 0
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    key_set = KeySet(spark, str(tmp_path), SCHEMA)
    key_set.commit(rows(*(("a", n) for n in range(1, 50, 2))), 1)
    unseen_df = key_set.unseen(rows(*[("a", n) for n in range(52)] * 2))
    subplan_parts = (
        get_physical_plan(unseen_df)
        .partition("LeftSemi")[2]
        .partition("Bucketed: true")
    )
    assert subplan_parts[1] and "Exchange" not in subplan_parts[0]
    assert collect_tuples(unseen_df) == [("a", 50), ("a", 51)]
    assert not spark.catalog.listTables(pattern="clickledger_*")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_kafka_log_offsets_are_unique_and_ordered_within_partition(spark):
    records_df = spark.createDataFrame(
        [
            (b"k", "café".encode(), "t", 1, 7, timestamp_at()),
            (None, b"other", "t", 0, 7, timestamp_at()),
            (b"k", None, "t", 1, 8, timestamp_at()),
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    messages = collect_tuples(
        kafka.from_records(records_df), "log_offset", "message_key", "payload"
    )
    assert len({offset for offset, *_ in messages}) == 3
    assert [rest for _, *rest in messages] == [
        [None, "other"],
        ["k", "café"],
        ["k", None],
    ]


def test_only_latest_update_per_key_is_sent_to_kafka(spark):
    updates = [
        {"topic": "t", "message_key": "k", "payload": payload}
        for payload in ("old", "new")
    ]
    assert collect_tuples(kafka.to_records(frame(spark, updates, RESULT_MESSAGES))) == [
        ("t", "k", "new")
    ]
