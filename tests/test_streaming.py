"""Multi-batch streaming tests: restarts, crash recovery, late events and published updates."""

import json
import math
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clickledger.events.codec import encode_events, write_replay
from clickledger.functions.times import EPOCH, epoch_ms
from clickledger.metrics.sessions import session_by_id
from clickledger.plans import reference_sql
from clickledger.schemas import ACTIVE_USERS, PRODUCTS, RESULTS, SESSIONS
from clickledger.serving.ranges import TimeRange
from clickledger.serving.table import ServingTable
from clickledger.serving.versions import latest_versions
from clickledger.sources.files import read_table, stream_lines, stream_parquet
from clickledger.sources.tables import BatchedTable
from clickledger.streaming import (
    aggregations,
    carts,
    categories,
    deduplication,
    ingest,
    windows,
)
from clickledger.streaming.dashboard import start_auto_refresh, start_live_dashboard
from clickledger.streaming.pipeline import run_pipeline
from tests.support import (
    FileBackedLog,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    event,
    message,
    stored_rows,
    collect_tuples,
)

# Maps each job's reference query name to its source table and start function.
JOBS = {
    "active_users_job": ("event_messages", aggregations.start_active_users),
    "product_analytics_job": ("event_messages", aggregations.start_product_analytics),
    "session_analytics_job": ("event_messages", aggregations.start_session_analytics),
    "event_ingest_job": ("event_messages", ingest.start_event_ingest),
    "serving_ingest_products": ("result_messages", ingest.start_serving_ingest),
    "stream_dedup_events": ("raw_events", deduplication.start_event_deduplication),
    "stream_sliding_active_users": ("raw_events", windows.start_sliding_active_users),
    "stream_gap_sessions": ("raw_events", windows.start_visits),
    "stream_abandoned_carts": ("raw_events", carts.start_abandoned_carts),
    "stream_category_revenue": ("raw_events", categories.start_category_revenue),
    "stream_live_category_totals": (
        "product_versions",
        categories.start_category_totals,
    ),
}


def written_time(row: dict) -> str:
    return (row["payload"] or "").partition('"event_timestamp": ')[2]


def event_time(row: dict):
    return row["event_timestamp"] or EPOCH


# Sort keys for order-sensitive jobs, chosen so that no event arrives late.
SORT_KEY_BY_JOB = {
    "active_users_job": written_time,
    "stream_dedup_events": lambda row: row["log_offset"],
    "stream_sliding_active_users": event_time,
    "stream_gap_sessions": event_time,
    "stream_abandoned_carts": event_time,
}


def wait_until(read_rows, expected: list[tuple]) -> None:
    deadline = time.monotonic() + 180
    while (actual := read_rows()) != expected:
        assert time.monotonic() < deadline, actual
        time.sleep(0.1)


def crash_after_first_write(monkeypatch, run_job) -> None:
    """Crash ``run_job`` after it writes a batch but before Spark commits it to the checkpoint."""

    def inject_crash(commit):
        def commit_and_crash(*args, **kwargs):
            commit(*args, **kwargs)
            raise RuntimeError("simulated crash")

        return commit_and_crash

    with monkeypatch.context() as patch:
        for table_cls in (BatchedTable, ServingTable):
            patch.setattr(table_cls, "commit", inject_crash(table_cls.commit))
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            run_job()


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_across_restarts_and_crash(
    spark, tmp_path, deployment, awkward_dir, monkeypatch, name
):
    source_table, start_job = JOBS[name]
    extra_args = {
        "serving_ingest_products": [PRODUCTS],
        "stream_category_revenue": [read_table(spark, awkward_dir, "product_catalog")],
    }.get(name, [])
    rows = sorted(
        stored_rows(awkward_dir, source_table),
        key=SORT_KEY_BY_JOB.get(name, lambda _: 0),
    )
    log = FileBackedLog(spark, tmp_path, source_table)
    batch_size = len(rows) // 3

    def run_job(batch: list[dict]):
        return start_job(log.deliver(batch), deployment, *extra_args).finish()

    run_job(rows[:batch_size])
    crash_after_first_write(
        monkeypatch, lambda: run_job(rows[batch_size : 2 * batch_size])
    )
    result_df = run_job(rows[2 * batch_size :]).drop("exact_revenue")
    if name == "event_ingest_job":
        result_df = ingest.ingest_outcomes(spark, deployment)
    assert_matches_sql(result_df, awkward_dir, reference_sql(name))


def test_finalized_minute_window_is_never_updated(spark, tmp_path, deployment):
    log = FileBackedLog(spark, tmp_path, "event_messages")

    def process_batch(**seconds_by_user: float) -> list[tuple]:
        rows = [
            message("page_view", timestamp_at(s), user_id=user)
            for user, s in seconds_by_user.items()
        ]
        result_df = aggregations.start_active_users(
            log.deliver(rows), deployment
        ).finish()
        return collect_tuples(result_df, "window_start", "active_users")

    assert process_batch(first=10, almost_closing=64.999) == []
    assert process_batch(behind_but_in_time=1, closing=65) == [(timestamp_at(0), 2)]
    assert process_batch(late=59, next_minute=60, much_later=600) == [
        (timestamp_at(0), 2),
        (timestamp_at(60), 3),
    ]
    assert aggregations.update_log(spark, deployment, ACTIVE_USERS).read().count() == 2


def make_consecutive_batch_stream(log: FileBackedLog, *batches: list[dict]):
    """Return a stream with one micro-batch per input batch and no empty batches in between."""
    for offset, rows in enumerate(batches, -len(batches)):
        existing_files = set(log.folder.iterdir())
        log.deliver(rows)
        (new_file,) = set(log.folder.iterdir()) - existing_files
        os.utime(new_file, (time.time() + 10 * offset,) * 2)
    return stream_parquet(
        log.spark, str(log.folder), log.schema, maxFilesPerTrigger="1"
    )


@pytest.mark.parametrize("together", [False, True])
def test_finalized_minute_window_drops_late_events_in_next_batch(
    spark, tmp_path, deployment, together
):
    first, closing, late = (
        message("page_view", timestamp_at(s), user_id=str(s)) for s in (10, 600, 59)
    )
    stream = make_consecutive_batch_stream(
        FileBackedLog(spark, tmp_path, "event_messages"), [first, closing], [late]
    )
    if together:
        aggregations.run_event_analytics(stream, deployment)
    else:
        aggregations.start_active_users(stream, deployment).finish()
    active_users_df = aggregations.result_table(spark, deployment, ACTIVE_USERS).read()
    assert collect_tuples(active_users_df, "window_start", "active_users") == [
        (timestamp_at(0), 1)
    ]


def test_finalized_windows_and_visits_drop_late_events_in_next_batch(
    spark, tmp_path, deployment
):
    first = event(None, timestamp_at(10), user_id="u")
    closing = event(None, timestamp_at(hours=2))
    late = [event(None, timestamp_at(59), user_id=user) for user in ("u", "other")]
    stream = make_consecutive_batch_stream(
        FileBackedLog(spark, tmp_path, "raw_events"), [first, closing], late
    )
    sliding_job = windows.start_sliding_active_users(stream, deployment, minutes=2)
    visits_job = windows.start_visits(stream, deployment)
    assert collect_tuples(sliding_job.finish(), "window_start", "active_users") == [
        (timestamp_at(-60), 1),
        (timestamp_at(0), 1),
    ]
    assert collect_tuples(visits_job.finish(), "user_id", "event_rows") == [("u", 1)]


@pytest.mark.parametrize("as_lines", [False, True])
def test_new_file_is_processed_regardless_of_modification_time(
    spark, tmp_path, deployment, as_lines
):
    log = FileBackedLog(spark, tmp_path, "event_messages")
    for file_index, days_old in enumerate((0, 30)):
        row = message("page_view", timestamp_at(), session_id=str(file_index))
        if as_lines:
            (log.folder / f"{file_index}.jsonl").write_text(row["payload"])
        stream = (
            stream_lines(spark, str(log.folder)) if as_lines else log.deliver([row])
        )
        os.utime(
            next(log.folder.glob(f"{file_index}.*")),
            (time.time() - days_old * 86_400,) * 2,
        )
        sessions_df = aggregations.start_session_analytics(stream, deployment).finish()
    assert collect_tuples(sessions_df, "session_id") == [("0",), ("1",)]


@pytest.mark.parametrize("results", [[PRODUCTS], RESULTS])
def test_each_message_is_parsed_once(spark, tmp_path, deployment, results):
    purchase = message("purchase", timestamp_at(), event_id="e", product_id="p")
    stream = FileBackedLog(spark, tmp_path, "event_messages").deliver([purchase])
    parse_count = 0
    for stage in aggregations.aggregation_stages(stream, deployment, results):
        for query in list(stage):
            query.awaitTermination()
            parse_count += query._jsq.explainInternal(False).count("from_json(")
    assert parse_count == 1


def test_category_totals_add_and_retract_extreme_revenue(spark, tmp_path, deployment):
    log = FileBackedLog(spark, tmp_path, "product_versions")

    def process_batch(**revenue_by_product: float) -> list[tuple]:
        rows = [
            {"product_id": product, "product_category": product[0], "revenue": revenue}
            for product, revenue in revenue_by_product.items()
        ]
        job = categories.start_category_totals(log.deliver(rows), deployment)
        return collect_tuples(job.finish(), "product_category", "revenue")

    totals = process_batch(a1=1e31, b1=math.inf, b2=1.0, c1=math.nan, d1=-1e20, d2=0.25)
    assert_same_rows(
        totals, [("a", 1e31), ("b", math.inf), ("c", math.nan), ("d", -1e20)]
    )
    totals = process_batch(b1=2.0, c1=None, d1=0.0)
    assert totals == [("a", 1e31), ("b", 3.0), ("c", 0.0), ("d", 0.25)]


def test_late_event_counts_only_in_open_sliding_windows(spark, tmp_path, deployment):
    log = FileBackedLog(spark, tmp_path, "raw_events")
    for seconds_by_user in (
        {"first": 0, None: 65},
        {"late": 30, "hopeless": -90, None: 600},
    ):
        rows = [
            event(None, timestamp_at(second), user_id=user)
            for user, second in seconds_by_user.items()
        ]
        job = windows.start_sliding_active_users(
            log.deliver(rows), deployment, minutes=2
        )
        counts = collect_tuples(job.finish(), "window_start", "active_users")
    assert counts == [
        (timestamp_at(-60), 1),
        (timestamp_at(0), 2),
        (timestamp_at(60), 0),
    ]


def test_only_changed_products_are_published_as_json_key_and_value(
    spark, tmp_path, deployment
):
    log = FileBackedLog(spark, tmp_path, "event_messages")
    purchase = message(
        "purchase", timestamp_at(0.12), event_id="e", product_id="p", total_amount=2.5
    )
    for rows in (
        [purchase, message("product_view", timestamp_at(), product_id="other")],
        [purchase],
    ):
        aggregations.start_product_analytics(log.deliver(rows), deployment).finish()

    updates_df = aggregations.update_log(spark, deployment, PRODUCTS).read()
    *earlier_updates, last_update = collect_dicts(updates_df.orderBy("log_offset"))
    assert len({update["log_offset"] for update in earlier_updates}) == 2
    assert json.loads(last_update["message_key"]) == {"product_id": "p"}
    assert json.loads(last_update["payload"]) == {
        "product_id": "p",
        "product_name": None,
        "product_category": None,
        "view_count": 0,
        "cart_adds": 0,
        "purchases": 1,
        "revenue": 5.0,
        "update_time": "2025-04-01 12:00:00.120",
    }


def test_replaying_stored_events_rebuilds_sessions(
    spark, tmp_path, deployment, awkward_dir
):
    events_df = read_table(spark, awkward_dir, "raw_events")
    replay_path = str(tmp_path / "replay")
    write_replay(encode_events(events_df), replay_path)
    rebuilt_df = aggregations.start_session_analytics(
        stream_lines(spark, replay_path), deployment
    ).finish()
    backfilled_df = session_by_id(events_df.filter("event_timestamp IS NOT NULL"))
    assert_same_rows(collect_tuples(rebuilt_df), collect_tuples(backfilled_df))


def test_product_id_is_parsed_from_escaped_field_name(spark, tmp_path, deployment):
    payload = '{"event_timestamp": "2025-04-01T12:00:00", "product\\u005fid": "p"}'
    stream = FileBackedLog(spark, tmp_path, "event_messages").deliver(
        [{"payload": payload}]
    )
    result_df = aggregations.start_product_analytics(stream, deployment).finish()
    assert collect_tuples(result_df, "product_id") == [("p",)]


def test_rerun_without_new_messages_leaves_tables_unchanged(
    spark, tmp_path, deployment
):
    log = FileBackedLog(spark, tmp_path, "event_messages")
    ids = {"user_id": "u", "session_id": "s", "product_id": "p"}
    stream = log.deliver(
        [message("purchase", timestamp_at(s), total_amount=3, **ids) for s in (0, 90)]
    )

    def run_analytics() -> tuple[list, list]:
        summary = collect_tuples(aggregations.run_event_analytics(stream, deployment))
        return summary, sorted((tmp_path / "tables").rglob("*.parquet"))

    first_run = run_analytics()
    assert first_run[0] == [
        ("active_users", 1, 1.0),
        ("product_analytics", 1, 6.0),
        ("user_sessions", 1, 6.0),
    ]
    assert run_analytics() == first_run


def test_pipeline_resumes_and_serves_every_version(spark, tmp_path, deployment):
    log = FileBackedLog(spark, tmp_path, "event_messages")
    ids = {"user_id": "u", "session_id": "s", "product_id": "p"}
    for second in (0, 90):
        purchase = message("purchase", timestamp_at(second), total_amount=3, **ids)
        run_pipeline(log.deliver([purchase]), deployment)

    active_users_df, products_df, sessions_df = (
        ingest.serving_table(spark, deployment, result).read() for result in RESULTS
    )
    assert collect_tuples(active_users_df, "window_start", "active_users") == [
        (epoch_ms(timestamp_at(0)), 1)
    ]
    assert collect_tuples(products_df, "update_time", "revenue") == [
        (epoch_ms(timestamp_at(0)), 3.0),
        (epoch_ms(timestamp_at(90)), 6.0),
    ]
    assert collect_tuples(
        latest_versions(sessions_df, SESSIONS), "purchases", "total_spent"
    ) == [(2, 6.0)]


def test_running_pipeline_serves_messages_as_they_arrive(spark, tmp_path, deployment):
    log = FileBackedLog(spark, tmp_path, "event_messages")
    serving_table = ingest.serving_table(spark, deployment, PRODUCTS)
    live_deployment = replace(deployment, interval=timedelta(milliseconds=200))
    with ThreadPoolExecutor() as pool:
        pipeline_future = pool.submit(
            run_pipeline, log.stream(), live_deployment, [PRODUCTS]
        )
        try:
            for expected in ([(3.0,)], [(3.0,), (6.0,)]):
                log.deliver(
                    [
                        message(
                            "purchase", timestamp_at(), product_id="p", total_amount=3
                        )
                    ]
                )
                wait_until(
                    lambda: collect_tuples(serving_table.read(), "revenue"), expected
                )
        finally:
            for query in spark.streams.active:
                query.stop()
    pipeline_future.result()


def test_quarantine_stores_payload_and_rejection_reason(spark, tmp_path, deployment):
    # Both invalid messages are synthetic test data.
    rows = [{"payload": "ping"}, message("refund", timestamp_at())]
    stream = FileBackedLog(spark, tmp_path, "event_messages").deliver(rows)
    assert ingest.start_event_ingest(stream, deployment).finish().isEmpty()

    unparseable, refund = collect_dicts(
        ingest.quarantine_table(spark, deployment).read().orderBy("log_offset")
    )
    assert (unparseable["payload"], unparseable["outcome"]) == ("ping", "unparseable")
    assert refund["payload"] == rows[1]["payload"]
    assert {"field_name": "event_type", "problem": "unknown_type"} in refund[
        "violations"
    ]


def test_purchase_matches_cart_add_across_batches(spark, tmp_path, deployment):
    log = FileBackedLog(spark, tmp_path, "raw_events")

    def process_batch(*rows: dict) -> list[tuple]:
        job = carts.start_abandoned_carts(log.deliver(list(rows)), deployment)
        return collect_tuples(job.finish(), "product_id")

    def make_product_event(event_type: str, second: float, product: str) -> dict:
        return event(event_type, timestamp_at(second), user_id="u", product_id=product)

    cart_adds = [
        make_product_event("add_to_cart", 0, product)
        for product in ("early", "just in time", "too late")
    ]
    assert process_batch(make_product_event("purchase", 60, "early")) == []
    assert process_batch(*cart_adds, event("page_view", timestamp_at(1805))) == []
    assert process_batch(
        make_product_event("purchase", 1800, "just in time"),
        make_product_event("purchase", 1800.001, "too late"),
        event("page_view", timestamp_at(1805.001)),
    ) == [("too late",)]
    assert process_batch(make_product_event("add_to_cart", 0, "overdue")) == [
        ("too late",)
    ]
    overdue_df = spark.read.parquet(deployment.table_path("abandoned_carts_overdue"))
    assert collect_tuples(overdue_df, "product_id") == [("overdue",)]


def test_visit_continues_when_inactivity_equals_session_gap(
    spark, tmp_path, deployment
):
    rows = [
        event("page_view", timestamp_at(second), user_id="u")
        for second in (0, 1800, 3600.001)
    ]
    anonymous_event = event("page_view", timestamp_at(3600.001 + 1805))
    stream = FileBackedLog(spark, tmp_path, "raw_events").deliver(
        [*rows, anonymous_event]
    )
    visits_df = windows.start_visits(stream, deployment).finish()
    assert collect_tuples(visits_df, "visit_start", "event_rows") == [
        (timestamp_at(0), 2),
        (timestamp_at(3600.001), 1),
    ]


def test_approx_counts_ignore_redelivered_events_after_restart(
    spark, tmp_path, deployment
):
    log = FileBackedLog(spark, tmp_path, "raw_events")
    purchase = event("purchase", None, product_id="p", total_amount=1.0)
    purchases = [purchase | {"event_id": event_id} for event_id in ("", "e")]
    for _ in range(2):
        result_df = aggregations.start_approx_product_counts(
            log.deliver(purchases), deployment
        ).finish()
    assert collect_tuples(result_df) == [("p", 0, 0, 2, 4.0)]


def test_job_rejects_table_written_with_different_checkpoint(
    spark, tmp_path, deployment
):
    stream = FileBackedLog(spark, tmp_path, "event_messages").deliver(
        [message("page_view", timestamp_at())]
    )
    ingest.start_event_ingest(stream, deployment).finish()
    with pytest.raises(ValueError, match="checkpoint"):
        ingest.start_event_ingest(
            stream, replace(deployment, checkpoints=str(tmp_path / "new"))
        )


def test_dashboard_auto_refresh_reflects_new_data_and_current_time(
    spark, tmp_path, deployment
):
    serving_log = FileBackedLog(spark, tmp_path, "product_versions")
    serving_log.deliver(
        [
            {
                "product_id": "p",
                "revenue": 1.0,
                "update_time": epoch_ms(timestamp_at(hours=-24)),
            }
        ]
    )
    now = timestamp_at(0)
    live_deployment = replace(deployment, interval=timedelta(milliseconds=200))
    job = start_auto_refresh(
        spark, str(serving_log.folder), live_deployment, clock=lambda: now
    )

    def wait_for_revenue(expected: float) -> None:
        panel_filter = "panel = 'totals'"
        wait_until(
            lambda: collect_tuples(job.table.read().filter(panel_filter), "revenue"),
            [(expected,)],
        )

    try:
        wait_for_revenue(1.0)
        serving_log.deliver(
            [
                {
                    "product_id": "p",
                    "revenue": 2.0,
                    "update_time": epoch_ms(timestamp_at(0)),
                }
            ]
        )
        wait_for_revenue(3.0)
        now = timestamp_at(30)
        wait_for_revenue(2.0)
    finally:
        job.query.stop()


def test_live_dashboard_upserts_versions_and_advances_only_preset_ranges(
    spark, tmp_path, deployment
):
    log, now = FileBackedLog(spark, tmp_path, "product_versions"), timestamp_at(0)

    def publish_version(product: str, revenue: float, hours: int) -> None:
        fields = {
            "product_id": product,
            "product_category": product,
            "revenue": revenue,
        }
        log.deliver([fields | {"update_time": epoch_ms(timestamp_at(hours=hours))}])

    def wait_for_shares(*expected: tuple) -> None:
        columns = ("range_name", "product_category", "share_pct")
        panel_filter = "panel = 'categories'"
        wait_until(
            lambda: collect_tuples(job.table.read().filter(panel_filter), *columns),
            list(expected),
        )

    publish_version("old", 1.0, hours=-24)
    publish_version("new", 1.0, hours=0)
    ranges = ["last_24h", TimeRange.custom(*[timestamp_at(hours=-24).date()] * 2)]
    interval = timedelta(milliseconds=200)
    job = start_live_dashboard(log.stream(), deployment, ranges, lambda: now, interval)
    try:
        custom_range_row = ("custom", "old", 100.0)
        wait_for_shares(
            custom_range_row, ("last_24h", "new", 50.0), ("last_24h", "old", 50.0)
        )
        publish_version("new", 3.0, hours=0)
        wait_for_shares(
            custom_range_row, ("last_24h", "new", 75.0), ("last_24h", "old", 25.0)
        )
        now = timestamp_at(30)
        wait_for_shares(custom_range_row, ("last_24h", "new", 100.0))
    finally:
        job.query.stop()
