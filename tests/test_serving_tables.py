"""Tests for date-partitioned serving tables, result topic seeding and update log reconciliation."""

import json
from datetime import date

import pytest

from clickledger.functions.times import DAY_MS, epoch_ms
from clickledger.loads.serving_days import ServingDays
from clickledger.metrics.active_users import active_users
from clickledger.plans import jobs
from clickledger.schemas import ACTIVE_USERS, PRODUCTS, RESULT_MESSAGES, SESSIONS
from clickledger.serving import panels
from clickledger.serving import table as serving
from clickledger.serving.ranges import TimeRange
from clickledger.serving.table import ServingTable
from clickledger.serving.topics import TOPICS, seed_messages
from clickledger.serving.updates import reconcile, with_payload_fields
from clickledger.serving.versions import latest_versions
from clickledger.sources.files import read_table
from clickledger.sources.kafka import Broker, to_records
from tests.support import (
    assert_same_rows,
    timestamp_at,
    event,
    frame,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture
def table(spark, tmp_path) -> ServingTable:
    return ServingTable(spark, str(tmp_path), PRODUCTS)


def make_product_versions_df(spark, offset_day_pairs: list[tuple[int, int | None]]):
    rows = [
        {"log_offset": offset, "product_id": "p", "update_time": day and day * DAY_MS}
        for offset, day in offset_day_pairs
    ]
    return frame(spark, rows, PRODUCTS.serving_schema)


def collect_offsets(df) -> list[int]:
    return [offset for (offset,) in collect_tuples(df, "log_offset")]


def test_appends_are_compacted_and_old_offsets_are_still_deduplicated(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(serving, "MAX_SMALL_PIECES", 3)
    monkeypatch.setattr(ServingTable, "RETAINED", 1)
    for batch_id in range(7):
        table.commit(
            make_product_versions_df(spark, [(batch_id, 1)]),
            batch_id,
            offsets_repeat=False,
        )
    table.commit(make_product_versions_df(spark, [(0, 1), (7, 1), (7, 1)]), 7)
    assert collect_offsets(table.read()) == list(range(8))
    assert len(table.pieces()) == len(list(tmp_path.glob("piece=*"))) == 2


def test_merge_rewrites_only_fragmented_partitions_and_tolerates_interruption(
    spark, table, monkeypatch
):
    def fail_publish(*_):
        raise InterruptedError

    table.commit(make_product_versions_df(spark, [(0, -1), (1, 2), (2, None)]), 0)
    table.commit(make_product_versions_df(spark, [(3, 2)]), 1)
    unaffected_pieces = {piece for piece in table.pieces() if piece.day != 2}
    pre_merge_snapshot = table.read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ServingTable, "_publish", fail_publish)
        table.merge()
    assert collect_offsets(table.read()) == [0, 1, 2, 3]

    ServingTable(spark, table.path, PRODUCTS).merge()
    assert [(p.day, p.rows) for p in set(table.pieces()) - unaffected_pieces] == [
        (2, 2)
    ]
    assert (
        collect_offsets(table.read())
        == collect_offsets(pre_merge_snapshot)
        == [0, 1, 2, 3]
    )


def test_refresh_prunes_partitions_outside_time_range(spark, table, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    table.commit(make_product_versions_df(spark, [(day, day) for day in range(5)]), 0)
    time_range = TimeRange.custom(date(1970, 1, 3), date(1970, 1, 3))
    refreshed = panels.refresh_dashboard(spark, table.path, [time_range])
    assert [file.split("/")[-2] for file in refreshed.inputFiles()] == [
        "serving_date=1970-01-03"
    ]
    assert "PartitionFilters: [isnotnull(serving_date" in get_physical_plan(refreshed)
    assert collect_offsets(table.read(time_range)) == [2]


def test_load_without_new_messages_leaves_data_files_unchanged(spark, tmp_path):
    update = {
        "topic": SESSIONS.name,
        "payload": '{"session_start": "0001-01-01 00:00:00"}',
    }
    messages = frame(spark, [update], RESULT_MESSAGES)
    tables = ServingDays(spark, str(tmp_path))
    tables.apply(messages, 0)
    initial_files = sorted(tmp_path.rglob("*.parquet"))
    for batch_id in (0, 1):
        tables.apply(messages, batch_id)
    assert sorted(tmp_path.rglob("*.parquet")) == initial_files
    partition_stats = collect_tuples(
        tables.days(1), "serving_date", "stored_rows", "appended_rows"
    )
    assert partition_stats == [(date.min, 1, 0)]


def test_seeded_topics_round_trip_all_current_rows(spark, data_dir):
    seeded = jobs.republish_result_topics(spark, data_dir)
    expected = {
        PRODUCTS.name: latest_versions(
            read_table(spark, data_dir, "product_versions"), PRODUCTS
        ),
        SESSIONS.name: latest_versions(
            read_table(spark, data_dir, "session_versions"), SESSIONS
        ),
        ACTIVE_USERS.name: active_users(read_table(spark, data_dir, "raw_events")),
    }

    def collect_with_epoch_ms(df, columns):
        return [
            tuple(
                epoch_ms(value) if hasattr(value, "tzinfo") else value for value in row
            )
            for row in collect_tuples(df, *columns)
        ]

    for result_spec in (PRODUCTS, SESSIONS, ACTIVE_USERS):
        decoded = with_payload_fields(
            seeded.filter(seeded.topic == TOPICS[result_spec.name]), result_spec
        )
        actual_and_expected = (
            collect_with_epoch_ms(df, result_spec.columns)
            for df in (decoded, expected[result_spec.name])
        )
        assert_same_rows(*actual_and_expected)


def test_topics_and_producer_options_are_configurable(spark):
    sessions = frame(spark, [], SESSIONS.serving_schema)
    events = frame(spark, [event(None, timestamp_at(5))])
    messages = seed_messages(
        make_product_versions_df(spark, [(4, 1)]),
        sessions,
        events,
        {PRODUCTS.name: "mine"},
    )
    assert collect_tuples(messages, "row_key", "source_offset") == [
        ("2025-04-01 12:00:00", None),
        ("p", 4),
    ]
    window_key = {
        "window_start": "2025-04-01 12:00:00.000",
        "window_end": "2025-04-01 12:01:00.000",
    }
    assert [
        (topic, json.loads(key))
        for topic, key, _ in collect_tuples(to_records(messages))
    ] == [
        ("active-users-per-minute", window_key),
        ("mine", {"product_id": "p"}),
    ]
    options = Broker("broker.test:9092", {"acks": "all"}).options
    assert options == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "kafka.acks": "all",
    }


def test_reconciliation_reports_each_discrepancy_type(spark):
    valid_payload = '{"update_time": "1970-01-01 00:00:01.5"}'
    truncated_payload = '{"update_time": "19'
    payloads_by_key = {
        "deleted": [valid_payload, None],
        "outdated": [valid_payload, truncated_payload],
        "missing": [None, "{}"],
        "never served": [truncated_payload, None],
        "returned": [valid_payload, None, valid_payload],
    }
    messages = [
        {"topic": topic, "message_key": key, "payload": payload}
        for topic in (PRODUCTS.name, "another topic")
        for key, payloads in payloads_by_key.items()
        for payload in payloads
    ]
    assert collect_tuples(
        reconcile(frame(spark, messages, RESULT_MESSAGES)).drop("topic")
    ) == [
        ("deleted", "deleted_but_served", 1, 0, 1500),
        ("missing", "missing", 5, None, None),
        ("outdated", "outdated", 3, 2, 1500),
    ]
