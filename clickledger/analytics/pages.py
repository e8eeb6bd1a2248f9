"""Page engagement and navigation analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import has, is_type, normalize_page_url
from clickledger.functions.numbers import or_zero, sum_or_zero
from clickledger.operators.graphs import find_hubs, shortest_depths
from clickledger.operators.keyed import with_shuffle_hint, union_by_name, top_per_group
from clickledger.operators.linear import solve
from clickledger.operators.ordered import (
    max_before,
    row_number,
    previous_non_null,
    with_window_aggregates,
    total,
)
from clickledger.operators.skew import join_lookup
from clickledger.schemas import PAGE_VIEW, PURCHASE
from clickledger.session import materialize

DAMPING = 0.85

# Both target an error well below 0.1%. Damping keeps PageRank paths short, whereas paths to a
# purchase can be much longer in parts of the graph than the solver's error estimate accounts for.
IMPORTANCE_TOLERANCE = 1e-4
PROBABILITY_TOLERANCE = 5e-6


def page_views(events: DataFrame) -> DataFrame:
    """Return page views that have a URL, adding ``page``: the URL without query and fragment."""
    return events.withColumn("page", normalize_page_url("page_url")).filter(
        is_type(PAGE_VIEW) & has("page")
    )


def page_engagement(events: DataFrame) -> DataFrame:
    """Compute per-page views, users, mean and exact median time spent, and session entries/exits."""
    views = page_views(events)
    by_user = views.groupBy("page", "user_id").agg(
        F.count("*").alias("views"),
        F.sum("time_spent").alias("seconds"),
        F.count("time_spent").alias("timed_views"),
    )

    ranked = with_window_aggregates(
        views.filter(has("time_spent")),
        ["page"],
        ["time_spent", "log_offset"],
        place=row_number(),
        of=total(F.lit(1)),
    )
    median_rows = ranked.filter(
        F.abs(2 * F.col("place") - F.col("of") - 1) <= 1
    ).select("page", F.col("time_spent").alias("middle"))

    visit = F.struct("event_timestamp", "log_offset", "page")
    entry_exit_pages = (
        views.filter(has("session_id", "event_timestamp"))
        .groupBy("session_id")
        .agg(F.array(F.min(visit)["page"], F.max(visit)["page"]).alias("ends"))
        .select(F.posexplode("ends").alias("is_exit", "page"))
    )
    return (
        union_by_name(by_user, median_rows, entry_exit_pages)
        .groupBy("page")
        .agg(
            F.sum("views").alias("views"),
            F.count("user_id").alias("users"),
            F.try_divide(F.sum("seconds"), F.sum("timed_views")).alias("mean_seconds"),
            F.avg("middle").alias("median_seconds"),
            sum_or_zero(1 - F.col("is_exit")).alias("entries"),
            sum_or_zero("is_exit").alias("exits"),
        )
    )


def page_transitions(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each page's ``top_n`` next pages with their share of its outgoing transitions."""
    with_previous_page = with_window_aggregates(
        page_views(events).filter(has("session_id", "event_timestamp")),
        ["session_id"],
        ["event_timestamp", "log_offset"],
        came_from=previous_non_null("page"),
    )
    transitions = materialize(
        with_previous_page.filter("came_from <> page")
        .groupBy(F.col("came_from").alias("page"), F.col("page").alias("next_page"))
        .agg(F.count("*").alias("moves"))
    )
    outgoing = transitions.groupBy("page").agg(F.sum("moves").alias("all_moves"))
    share = F.col("moves") / F.col("all_moves")
    return (
        top_per_group(
            transitions, ["page"], [F.desc("moves"), "next_page"], top_n, "next_rank"
        )
        .join(outgoing, "page")
        .select("page", "next_rank", "next_page", "moves", share.alias("share"))
    )


def page_importance(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over referrer-to-page links, weighted by click count.

    Dangling nodes distribute their rank uniformly, like the random jump. This only scales the
    solution, so it is omitted from the iteration and the scores are normalized afterwards.
    """
    pages, links = _build_link_graph(events)
    links = materialize(links)
    outgoing = links.groupBy("src").agg(F.sum("count").alias("outgoing"))
    edges = join_lookup(links, with_shuffle_hint(outgoing), "src").withColumn(
        "weight", damping * F.col("count") / F.col("outgoing")
    )
    raw_scores = solve(
        pages.withColumn("constant", F.lit(1.0)), edges, IMPORTANCE_TOLERANCE
    )
    inbound = links.groupBy(F.col("dst").alias("node")).agg(
        F.sum("count").alias("inbound")
    )
    score = F.col("value") / raw_scores.agg(F.sum("value")).scalar()
    return (
        pages.join(with_shuffle_hint(raw_scores), "node")
        .join(with_shuffle_hint(inbound), "node", "left")
        .select("page", score.alias("score"), or_zero("inbound").alias("inbound_links"))
    )


def page_click_depth(events: DataFrame, home_page: str) -> DataFrame:
    """Return the shortest path length from ``home_page`` to each page, or null if unreachable."""
    pages, links = _build_link_graph(events)
    depths = shortest_depths(
        materialize(links), pages.filter(F.col("page") == home_page)
    )
    return pages.join(with_shuffle_hint(depths), "node", "left").select("page", "depth")


def page_purchase_probability(events: DataFrame) -> DataFrame:
    """Compute each page's probability of leading to a purchase, given the observed transitions.

    Each session's page views before its first purchase form a path of an absorbing Markov chain.
    Self-loops do not affect absorption probabilities, so they are excluded from the equations.
    """
    transitions = materialize(_count_path_transitions(events))
    count = F.col("count")
    is_self_loop = F.col("came_from").eqNullSafe(F.col("page"))
    is_page_view = has("page")
    pages = _assign_node_ids(
        transitions.groupBy(F.coalesce("page", "came_from").alias("page")).agg(
            F.sum(F.when(is_page_view, count)).alias("visits"),
            F.sum(F.when(is_page_view & ~is_self_loop, count)).alias("departures"),
            sum_or_zero(F.when(~is_page_view, count)).alias("bought"),
        )
    )
    # Reverse the edges: probability propagates from the next page back to the previous one.
    origins = pages.selectExpr("page AS came_from", "node AS dst", "departures")
    hubs = find_hubs(transitions, "came_from", "page")
    edges = hubs.on("came_from").join(
        transitions.filter("came_from <> page"), with_shuffle_hint(origins)
    )
    edges = hubs.on("page").join(
        edges, with_shuffle_hint(pages.selectExpr("page", "node AS src"))
    )
    edges = edges.withColumn("weight", count / F.col("departures"))
    constants = pages.withColumn("constant", F.col("bought") / F.col("departures"))
    solution = solve(constants, edges, PROBABILITY_TOLERANCE)
    probability = F.least("value", F.lit(1.0)).alias("purchase_probability")
    return pages.join(with_shuffle_hint(solution), "node").select(
        "page", "visits", probability
    )


def _count_path_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``came_from`` (null at path start) to ``page`` (null on purchase)."""
    path_events = (
        events.filter(has("session_id", "event_timestamp"))
        .withColumn("page", F.when(is_type(PAGE_VIEW), normalize_page_url("page_url")))
        .filter(is_type(PURCHASE) | has("page"))
    )
    paths = with_window_aggregates(
        path_events,
        ["session_id"],
        ["event_timestamp", is_type(PAGE_VIEW), "log_offset"],
        came_from=previous_non_null("page"),
        has_bought=max_before(is_type(PURCHASE)),
    )
    return (
        paths.filter("has_bought IS NOT TRUE AND coalesce(page, came_from) IS NOT NULL")
        .groupBy("came_from", "page")
        .count()
    )


def _build_link_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return pages with node ids, and the ``src, dst`` links between them with click counts."""
    referrer_counts = materialize(
        page_views(events)
        .groupBy(normalize_page_url("referrer_url").alias("referrer"), "page")
        .count()
    )
    pages = _assign_node_ids(referrer_counts.select("page").distinct())
    links = referrer_counts.filter("referrer <> page")
    hubs = find_hubs(links, "referrer", "page")
    for url_col, node_col in (("referrer", "src"), ("page", "dst")):
        links = hubs.on(url_col).join(
            links, with_shuffle_hint(pages.toDF(url_col, node_col))
        )
    return pages, links.select("src", "dst", "count")


def _assign_node_ids(pages: DataFrame) -> DataFrame:
    """Assign each page a fixed ``node`` id so that iterations shuffle integers instead of URLs."""
    return materialize(pages.withColumn("node", F.monotonically_increasing_id()))
