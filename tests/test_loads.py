"""Batch loads are idempotent and independent of batch boundaries."""

import json

import pytest

from clickledger.loads.compaction import CompactedLog
from clickledger.loads.current_products import CurrentProducts
from clickledger.loads.daily_revenue import DailyRevenue
from clickledger.loads.product_totals import ProductTotals
from clickledger.plans import reference_sql
from clickledger.schemas import PRODUCTS, RESULT_MESSAGES
from clickledger.sources.files import read_events
from clickledger.sources.tables import KeyedTable
from tests.support import assert_matches_sql, timestamp_at, event, frame, collect_tuples


def update(offset: int, product_id: str, view_count: int | None) -> dict:
    """Build a product update message, or a tombstone if ``view_count`` is None."""
    return {
        "log_offset": offset,
        "topic": PRODUCTS.name,
        "message_key": json.dumps({"product_id": product_id}),
        "payload": (
            None if view_count is None else json.dumps({"view_count": view_count})
        ),
    }


def test_product_totals_are_idempotent_and_recover_from_partial_write(
    spark, tmp_path, awkward_dir, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    events = read_events(spark, awkward_dir)
    batches = [
        events.filter(f"pmod(log_offset, 3) = {batch_id}") for batch_id in range(3)
    ]
    table = ProductTotals(spark, str(tmp_path))
    table.apply(batches[0], 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "commit", fail_commit)
        table.apply(batches[1], 1)
    for batch_id in (1, 2, 1, 2):
        ProductTotals(spark, str(tmp_path)).apply(batches[batch_id], batch_id)
    assert_matches_sql(table.read(), awkward_dir, reference_sql("product_analytics"))


def test_out_of_order_update_does_not_restore_deleted_product(spark, tmp_path):
    first_batch = [
        update(1, "kept", 1),
        update(2, "changed", 1),
        update(5, "gone", None),
    ]
    second_batch = [update(3, "gone", 9), update(0, "kept", 9), update(6, "changed", 2)]
    table = CurrentProducts(spark, str(tmp_path))
    for batch_id, rows in enumerate([first_batch, second_batch, second_batch]):
        table.apply(frame(spark, rows, RESULT_MESSAGES), batch_id)

    assert collect_tuples(table.read(), "product_id", "view_count") == [
        ("changed", 2),
        ("kept", 1),
    ]
    assert collect_tuples(table.outcomes(1), "outcome") == [
        ("unchanged",),
        ("updated",),
    ]
    assert collect_tuples(table.outcomes(2), "outcome") == [
        ("unchanged",),
        ("unchanged",),
    ]


def test_late_purchases_rewrite_only_affected_date_partitions(spark, tmp_path):
    def make_purchase(event_day: int, arrival_day: int) -> dict:
        return event(
            "purchase",
            timestamp_at(days=event_day),
            arrived_at=timestamp_at(days=arrival_day),
            total_amount=10.0,
        )

    table = DailyRevenue(spark, str(tmp_path))
    table.apply(frame(spark, [make_purchase(0, 0), make_purchase(1, 1)]), 0)
    initial_files = set(tmp_path.rglob("*.parquet"))
    for batch_id, rows in [
        (1, [make_purchase(0, 2)]),
        (1, [make_purchase(0, 2)]),
        (2, [make_purchase(0, 2), make_purchase(0, 3)]),
    ]:
        table.apply(frame(spark, rows), batch_id)

    changed_files = set(tmp_path.rglob("*.parquet")) ^ initial_files
    assert {file.parent.name for file in changed_files} == {"event_date=2025-04-01"}
    assert collect_tuples(table.read()) == [
        (timestamp_at().date(), 10.0, 40.0, 4, 3, 2),
        (timestamp_at(days=1).date(), 10.0, 10.0, 1, 0, 0),
    ]


def test_compacted_log_keeps_reinserted_keys_and_partitions_by_topic(spark, tmp_path):
    rows = [update(1, "back", 1), update(2, "back", None), *[update(3, "back", 2)] * 2]
    rows += [
        update(4, "gone", 1),
        update(5, "gone", None),
        update(6, "gone", 1) | {"topic": "x"},
    ]
    log = CompactedLog(spark, str(tmp_path))
    log.rebuild(frame(spark, rows, RESULT_MESSAGES))

    assert collect_tuples(log.read(), "topic", "log_offset", "versions") == [
        (PRODUCTS.name, 3, 3),
        ("x", 6, 1),
    ]
    partition_dirs = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert partition_dirs == {f"topic={PRODUCTS.name}", "topic=x"}
