"""Tests comparing the iterative page graph metrics with dense, single-machine solutions."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from clickledger.plans import reports
from tests.support import (
    timestamp_at,
    event,
    get_physical_plan,
    stored_rows,
    collect_tuples,
    write_tables,
)

HOME_URL = "https://shop.example/"


def normalize_url(url: str | None) -> str:
    return re.split("[?#]", url or "")[0]


def build_link_graph(data_dir: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the sorted pages and a (source, target) index pair for each link traversal."""
    views = [
        row
        for row in stored_rows(data_dir, "raw_events")
        if row["event_type"] == "page_view"
    ]
    url_pairs = [
        (normalize_url(row["referrer_url"]), normalize_url(row["page_url"]))
        for row in views
    ]
    pages = sorted({page for _, page in url_pairs if page})
    page_index = {page: index for index, page in enumerate(pages)}
    return pages, [
        (page_index[a], page_index[b])
        for a, b in url_pairs
        if a != b and {a, b} <= page_index.keys()
    ]


def test_page_importance_matches_exact_pagerank(spark, data_dir):
    pages, links = build_link_graph(data_dir)
    num_pages = len(pages)
    link_counts = np.zeros((num_pages, num_pages))
    for source, target in links:
        link_counts[target, source] += 1
    out_degrees = link_counts.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, link_counts / np.maximum(out_degrees, 1), 1 / num_pages
    )
    expected = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transition_matrix,
        np.full(num_pages, 0.15 / num_pages),
    )

    urls, scores, in_degrees = zip(
        *collect_tuples(reports.page_importance(spark, data_dir))
    )
    assert list(urls) == pages
    assert list(in_degrees) == link_counts.sum(axis=1).tolist()
    assert scores == pytest.approx(expected, rel=1e-3, abs=0)
    assert sum(scores) == pytest.approx(1)


def test_click_depth_matches_breadth_first_search(spark, data_dir):
    pages, links = build_link_graph(data_dir)
    depths, frontier, depth = {}, {pages.index(HOME_URL)}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            target for source, target in links if source in frontier
        } - depths.keys()
        depth += 1

    expected = [(page, depths.get(index)) for index, page in enumerate(pages)]
    assert collect_tuples(reports.page_click_depth(spark, data_dir)) == expected


def test_click_depth_is_null_when_home_page_is_missing(spark, awkward_dir):
    depths = reports.page_click_depth(spark, awkward_dir, host="elsewhere.test")
    assert set(collect_tuples(depths, "depth")) == {(None,)}


def build_session_paths(data_dir: str) -> list[list[str | bool]]:
    """Return each session's pages before its first purchase, followed by a conversion flag."""
    sessions = defaultdict(list)
    for row in stored_rows(data_dir, "raw_events"):
        if row["session_id"] is not None and row["event_timestamp"]:
            sessions[row["session_id"]].append(row)

    paths = []
    for rows in sessions.values():
        rows.sort(key=lambda row: (row["event_timestamp"], row["log_offset"]))
        purchase_times = [
            row["event_timestamp"] for row in rows if row["event_type"] == "purchase"
        ]
        pre_purchase_rows = [
            row
            for row in rows
            if not purchase_times or row["event_timestamp"] < purchase_times[0]
        ]
        pages = [
            normalize_url(row["page_url"])
            for row in pre_purchase_rows
            if row["event_type"] == "page_view"
        ]
        paths.append([*filter(None, pages), bool(purchase_times)])
    return paths


def test_purchase_probability_matches_absorbing_markov_chain(spark, data_dir):
    transitions = [
        transition
        for path in build_session_paths(data_dir)
        for transition in pairwise(path)
    ]
    visit_counts = dict(sorted(Counter(page for page, _ in transitions).items()))
    page_index = {page: index for index, page in enumerate(visit_counts)}
    coefficients = np.diag(list(visit_counts.values()))
    purchase_counts = np.zeros(len(visit_counts))
    for page, next_state in transitions:
        if isinstance(next_state, bool):
            purchase_counts[page_index[page]] += next_state
        else:
            coefficients[page_index[page], page_index[next_state]] -= 1

    actual = collect_tuples(reports.page_purchase_probability(spark, data_dir))
    assert [row[:2] for row in actual] == list(visit_counts.items())
    expected = np.linalg.solve(coefficients, purchase_counts)
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-3, abs=1e-12)


@pytest.mark.parametrize(
    "report",
    [
        reports.page_importance,
        reports.page_click_depth,
        reports.page_purchase_probability,
    ],
)
def test_pages_and_links_are_not_broadcast_even_for_small_files(
    spark, tmp_path, monkeypatch, report
):
    # Synthetic browsing session.
    urls = [None, HOME_URL, f"{HOME_URL}a", f"{HOME_URL}b", HOME_URL, f"{HOME_URL}cart"]
    rows = [
        event(
            "page_view",
            timestamp_at(second),
            session_id="s",
            referrer_url=referrer,
            page_url=url,
        )
        for second, (referrer, url) in enumerate(pairwise(urls))
    ]
    data_dir = write_tables(
        tmp_path, raw_events=[*rows, event("purchase", timestamp_at(9), session_id="s")]
    )
    original_write = DataFrameWriter.parquet

    def collect_and_assert_no_broadcast(df: DataFrame) -> list:
        # AQE may switch to a broadcast join at runtime, so inspect the plan after execution.
        collected_rows = df.collect()
        assert "BroadcastExchange" not in get_physical_plan(df)
        return collected_rows

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        collect_and_assert_no_broadcast(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    assert len(collect_and_assert_no_broadcast(report(spark, data_dir))) == 4
