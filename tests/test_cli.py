"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta

import pytest

from clickledger.cli import main
from clickledger.functions.times import epoch_ms
from clickledger.loads.product_totals import ProductTotals
from clickledger.plans import all_plans
from tests.support import (
    FileBackedLog,
    timestamp_at,
    event,
    message,
    collect_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def locations(deployment) -> list[str]:
    return ["--output", deployment.output, "--checkpoints", deployment.checkpoints]


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(all_plans())


@pytest.mark.parametrize(
    ("options", "names"),
    [
        ("--now 2025-04-02T12:00:00 --range last_24h", ["new"]),
        ("--now 2025-04-02T12:00:00", ["new", "old"]),
        ("--now 2025-04-02T12:00:00 --limit 1", ["new"]),
        ("--dates 2025-03-01 2025-03-31", ["old"]),
    ],
)
def test_panel_query_applies_range_and_limit(spark, tmp_path, options, names):
    versions = [
        {"product_id": name, "product_name": name, "update_time": epoch_ms(update_time)}
        for name, update_time in (
            ("new", timestamp_at()),
            ("old", timestamp_at(days=-1)),
        )
    ]
    data_dir = write_tables(tmp_path, product_versions=versions)
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "product_performance",
            "--data",
            data_dir,
            "--output",
            output_path,
            *options.split(),
        ]
    )
    assert collect_tuples(spark.read.parquet(output_path), "product_name") == [
        (name,) for name in names
    ]


def test_rejects_unsupported_query_option():
    with pytest.raises(SystemExit, match="does not take --range"):
        main(["run", "events_basic", "--data", "unused", "--range", "last_7d"])


def test_dashboard_reads_pipeline_output(spark, tmp_path, deployment, locations):
    log = FileBackedLog(spark, tmp_path, "event_messages")
    event_age = timedelta(hours=1)
    log.deliver(
        [
            message(
                "purchase",
                datetime.now(UTC) - event_age,
                product_id="p",
                total_amount=4,
            )
        ]
    )
    main(["pipeline", "--input", str(log.folder), *locations])
    serving_path = deployment.table_path("serving/product_analytics")
    main(["dashboard", "--serving", serving_path, "--once", *locations])

    dashboard_df = spark.read.parquet(deployment.table_path("dashboard"))
    panels = ("categories", "products", "totals", "trend")
    assert collect_tuples(dashboard_df, "panel", "revenue") == [
        (panel, 4.0) for panel in panels
    ]

    date_args = ["--dates", "2000-01-01", "2999-12-31"]
    main(
        [
            "dashboard",
            "--serving",
            serving_path,
            "--once",
            "--latest-only",
            *date_args,
            *locations,
        ]
    )
    live_df = spark.read.parquet(deployment.table_path("live_dashboard")).filter(
        "top_ten"
    )
    assert collect_tuples(live_df, "range_name", "total_revenue", "revenue_rank") == [
        ("custom", 4.0, 1)
    ]


def test_republish_seeds_log_topics(spark, tmp_path):
    data_dir = write_tables(tmp_path, product_versions=[{"product_id": "p"}])
    log_path = tmp_path / "log"
    main(
        [
            "republish",
            "--data",
            data_dir,
            f"--log={log_path}",
            "--topic",
            "product_analytics",
            "mine",
        ]
    )
    assert collect_tuples(spark.read.parquet(str(log_path)), "topic", "row_key") == [
        ("mine", "p")
    ]


def test_stream_processes_backlog_in_micro_batches(
    spark, tmp_path, deployment, locations
):
    log = FileBackedLog(spark, tmp_path, "raw_events")
    for event_ids in ("ab", "bc"):
        log.deliver(
            [
                event("page_view", timestamp_at(), event_id=event_id)
                for event_id in event_ids
            ]
        )
    rate_limit_args = ["--source-option", "maxFilesPerTrigger", "1"]
    main(
        [
            "stream",
            "unique_events",
            "--input",
            str(log.folder),
            *rate_limit_args,
            *locations,
        ]
    )

    deduplicated_df = spark.read.parquet(deployment.table_path("unique_events"))
    assert collect_tuples(deduplicated_df, "event_id") == [("a",), ("b",), ("c",)]
    assert collect_tuples(deduplicated_df, "batch") == [(0,), (0,), (1,)]


def test_load_is_idempotent(spark, tmp_path):
    log = FileBackedLog(spark, tmp_path, "raw_events")
    table_path = str(tmp_path / "totals")
    log.deliver(
        [
            event(
                "purchase",
                timestamp_at(),
                event_id="e",
                product_id="p",
                total_amount=4.0,
            )
        ]
    )
    for _ in range(2):
        main(
            [
                "load",
                "product_totals",
                f"--input={log.folder}",
                f"--table={table_path}",
                "--number=0",
            ]
        )
    assert collect_tuples(
        ProductTotals(spark, table_path).read(), "purchases", "revenue"
    ) == [(1, 4.0)]


def test_serves_and_compacts_update_log(spark, tmp_path, deployment, locations):
    log = FileBackedLog(spark, tmp_path, "result_messages")
    compacted_path = str(tmp_path / "compacted")
    payloads = [
        f'{{"window_start": "1970-01-01 00:01:00", "active_users": {n}}}'
        for n in (1, 2)
    ]
    log.deliver(
        [{"topic": "active_users", "message_key": "k", "payload": p} for p in payloads]
    )
    main(["serve", "active_users", f"--input={log.folder}", *locations])
    main(["compact", f"--input={log.folder}", f"--table={compacted_path}"])

    serving_df = spark.read.parquet(deployment.table_path("serving/active_users"))
    assert collect_tuples(serving_df, "window_start", "active_users") == [
        (60_000, 1),
        (60_000, 2),
    ]
    assert collect_tuples(
        spark.read.parquet(compacted_path), "payload", "versions"
    ) == [(payloads[1], 2)]
