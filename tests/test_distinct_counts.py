"""Reports that count several kinds of ids at once: what they give, and how much they shuffle."""

from itertools import product

import pytest
from pyspark.sql import DataFrame

from clickledger.plans import reference_sql, reports
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    changed_settings,
    event,
    write_tables,
)


def get_shuffle_row_counts(result: DataFrame) -> list[int]:
    """Compute ``result``, and tell how many rows each of its shuffles wrote."""

    def written(node) -> list[int]:
        children = node.children()
        below = [
            rows for n in range(children.size()) for rows in written(children.apply(n))
        ]
        if node.nodeName() != "Exchange":
            return below
        return [*below, node.metrics().apply("shuffleRecordsWritten").value()]

    with changed_settings(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        result.collect()
        return written(result._jdf.queryExecution().executedPlan())


@pytest.fixture
def report(spark, tmp_path):
    """Run a report over some events and hold it against its SQL."""

    def run(query, rows: list[dict]) -> DataFrame:
        data_dir = write_tables(tmp_path, raw_events=rows)
        assert_matches_sql(
            query(spark, data_dir), data_dir, reference_sql(query.__name__)
        )
        return query(spark, data_dir)

    return run


def test_the_cube_shuffles_an_event_id_once(report):
    views = [
        event("product_view", timestamp_at(), event_id=f"e{n}", user_id="u")
        for n in range(500)
    ]
    assert sum(
        get_shuffle_row_counts(report(reports.segment_funnel_cube, views))
    ) < 1.2 * len(views)


def test_the_cube_does_not_shuffle_a_user_for_each_grouping(report):
    visits = [
        event(
            "page_view",
            timestamp_at(),
            user_id=f"u{n}",
            device_type=device,
            os=device,
            browser=device,
        )
        for n, device in product(range(250), "ab")
    ]
    assert max(
        get_shuffle_row_counts(report(reports.segment_funnel_cube, visits))
    ) < 2 * len(visits)


def test_the_cube_does_not_gather_the_rows_of_a_hot_event_id_or_user(
    report, eager_splitting
):
    views = [
        event("product_view", timestamp_at(), event_id="hot", user_id="hot", os=os)
        for os in "ab" * 500
    ]
    views.append(event("product_view", timestamp_at(), event_id="rare"))
    assert (
        max(get_shuffle_row_counts(report(reports.segment_funnel_cube, views)))
        < len(views) / 10
    )


def test_the_cube_counts_null_empty_repeated_and_shared_ids(report):
    kinds = ("purchase", "add_to_cart", "Purchase", None)
    values = (None, "", "a")
    rows = [
        event(
            kind,
            None,
            event_id=name,
            user_id=name,
            os=os,
            browser=browser,
            total_amount=1.5,
        )
        for kind, name, os, browser in product(kinds, values, values, values)
    ]
    rows += [
        event("purchase", timestamp_at(), event_id="redelivered", location="a")
    ] * 3
    rows += [
        event("product_view", timestamp_at(), event_id="moved", location=town)
        for town in "aabbc"
    ]
    rows += [event(None, None, device_type="nobody's", location="nowhere")]
    report(reports.segment_funnel_cube, rows)


def test_lifetime_value_shuffles_the_ids_of_a_busy_user_once_and_then_only_counts(
    report,
):
    sales = [
        event(
            "purchase",
            timestamp_at(),
            user_id="u",
            session_id=f"s{n}",
            order_id=f"o{n}",
        )
        for n in range(250)
    ]
    *parts, by_user = get_shuffle_row_counts(
        report(reports.user_lifetime_value, sales * 2)
    )
    days, sessions, orders = 1, len(sales), len(sales)
    assert sum(parts) == days + sessions + orders
    assert by_user < len(sales) / 10


def test_lifetime_value_counts_null_empty_and_repeated_values(report):
    kinds = ("purchase", "Purchase", None)
    values = (None, "", "a")
    rows = [
        event(
            kind,
            time,
            user_id=user,
            session_id=name,
            order_id=name,
            product_category=name,
        )
        for kind, time, user, name in product(
            kinds, (None, timestamp_at(), timestamp_at(days=1)), values, values
        )
    ]
    rows += [event("purchase", None, user_id="no order", total_amount=-2.5)] * 2
    rows += [
        event("purchase", timestamp_at(), user_id="tie", product_category=name)
        for name in "Abbéé"
    ]
    rows += [
        event(
            "product_view",
            timestamp_at(),
            user_id="looks",
            product_category="a",
            total_amount=1.0,
        )
    ]
    rows += [event(None, None, user_id="nothing known")]
    report(reports.user_lifetime_value, rows)
