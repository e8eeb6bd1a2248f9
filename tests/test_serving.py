"""Tests for serving rows, time ranges and dashboard panel parameters."""

from datetime import date

import pytest

from clickledger.functions.times import DAY_MS, epoch_ms
from clickledger.schemas import PRODUCTS, RESULT_MESSAGES
from clickledger.serving import panels
from clickledger.serving.ranges import TimeRange
from clickledger.serving.updates import to_serving_rows
from tests.support import (
    FileBackedLog,
    timestamp_at,
    frame,
    get_physical_plan,
    collect_tuples,
)

FULL_TIME_RANGE = TimeRange("everything", -DAY_MS, DAY_MS)


def make_products_df(spark, *rows: dict):
    versions = [{"product_id": "p", "update_time": 0} | row for row in rows]
    return frame(spark, versions, PRODUCTS.serving_schema)


def test_custom_range_covers_whole_utc_days():
    assert TimeRange.custom(date(1970, 1, 1), date(1970, 1, 2)).end_ms == 2 * DAY_MS - 1
    with pytest.raises(ValueError, match="ends before it starts"):
        TimeRange.custom(date(2025, 1, 2), date(2025, 1, 1))


def test_preset_range_treats_naive_datetime_as_utc():
    week = TimeRange.preset("last_7d", timestamp_at().replace(tzinfo=None))
    assert (week.start_ms, week.end_ms) == (
        epoch_ms(timestamp_at(days=-7)),
        epoch_ms(timestamp_at()),
    )


def test_range_bounds_are_inclusive_and_empty_range_returns_zeros(spark):
    products = make_products_df(
        spark, *({"update_time": ms, "view_count": 1} for ms in (9, 10, 20, 21, None))
    )
    totals = panels.key_metrics(
        products, [TimeRange("some", 10, 20), TimeRange("none", 50, 60)]
    )
    assert collect_tuples(totals, "range_name", "total_views", "total_revenue") == [
        ("none", 0, 0.0),
        ("some", 2, 0.0),
    ]


def test_rates_round_half_to_even_and_are_null_for_zero_denominator(spark):
    products = make_products_df(
        spark,
        {"product_name": "a", "view_count": 400, "cart_adds": 1, "purchases": 3},
        {"product_name": "b", "view_count": 0, "cart_adds": 0, "purchases": 1},
        {"product_name": "c", "view_count": 2000, "cart_adds": 17, "purchases": 0},
    )
    performance = panels.product_performance(products, FULL_TIME_RANGE)
    assert collect_tuples(
        performance, "product_name", "view_to_cart", "cart_to_purchase"
    ) == [
        ("a", 0.2, 300.0),
        ("b", None, None),
        ("c", 0.8, 0.0),
    ]


def test_revenue_trend_is_chronological_and_limit_preserves_grand_total(spark):
    products = make_products_df(
        spark, *({"update_time": ms, "revenue": 1.0} for ms in (120_000, -1, 59_999))
    )
    all_rows, limited_rows = (
        panels.revenue_trend(products, FULL_TIME_RANGE, limit=n).collect()
        for n in (None, 2)
    )
    assert [row.time_bucket for row in all_rows] == [-60_000, 0, 120_000]
    assert [(row.time_bucket, row.total_revenue) for row in limited_rows] == [
        (-60_000, 3.0),
        (0, 3.0),
    ]


def test_top_products_break_ties_by_name_without_full_sort(spark):
    revenues = {None: 0.3, "b": 0.1 + 0.2, "a": 0.3, "poor": 0.29}
    products = make_products_df(
        spark, *({"product_name": n, "revenue": r} for n, r in revenues.items())
    )
    top_products = panels.top_products(products, FULL_TIME_RANGE, size=3)
    assert collect_tuples(top_products, "revenue_rank", "product_name") == [
        (1, "a"),
        (2, "b"),
        (3, None),
    ]
    assert "TakeOrderedAndProject" in get_physical_plan(top_products)


def test_refresh_reads_new_versions_and_supports_latest_only(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    serving_log = FileBackedLog(spark, tmp_path, "product_versions")

    def refresh_totals(**options):
        refreshed = panels.refresh_dashboard(
            spark, str(serving_log.folder), [FULL_TIME_RANGE], **options
        )
        return refreshed.filter("panel = 'totals'").select("views")

    serving_log.deliver([{"product_id": "p", "update_time": 0, "view_count": 1}])
    assert collect_tuples(refresh_totals()) == [(1,)]
    serving_log.deliver([{"product_id": "p", "update_time": 0, "view_count": 2}])
    assert collect_tuples(refresh_totals()) == [(3,)]
    assert collect_tuples(refresh_totals(latest_only=True)) == [(2,)]
    assert f"LessThanOrEqual(update_time,{DAY_MS})" in get_physical_plan(
        refresh_totals()
    )


def test_sql_panel_binds_time_range_parameters(spark):
    products = make_products_df(
        spark, {"revenue": 2.0}, {"revenue": 5.0, "update_time": 2 * DAY_MS}
    )
    query = "SELECT sum(revenue) FROM {versions} WHERE update_time BETWEEN :start_ms AND :end_ms"
    assert collect_tuples(
        panels.run_sql(spark, query, FULL_TIME_RANGE, versions=products)
    ) == [(2.0,)]


@pytest.mark.parametrize(
    ("fill_defaults", "expected"),
    [(True, ("null", 0, 4, 1120)), (False, (None, None, 4, 1120))],
)
def test_missing_values_use_serving_defaults_when_enabled(
    spark, fill_defaults, expected
):
    payload = '{"view_count": "n/a", "cart_adds": "4", "update_time": "1970-01-01 00:00:01.12"}'
    updates = frame(
        spark, [{"topic": PRODUCTS.name, "payload": payload}], RESULT_MESSAGES
    )
    serving_rows = to_serving_rows(updates, PRODUCTS, fill_defaults)
    assert collect_tuples(
        serving_rows, "product_name", "view_count", "cart_adds", "update_time"
    ) == [expected]
