"""Conversion funnels, session summaries and referrer attribution."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import revenue_amount, has, extract_host, is_type
from clickledger.functions.numbers import sum_or_zero
from clickledger.functions.times import DAY_MS, utc_date
from clickledger.operators.keyed import union_by_name
from clickledger.operators.ordered import (
    row_number,
    previous_non_null,
    running_max,
    with_window_aggregates,
    total,
)
from clickledger.operators.skew import HotKeys
from clickledger.schemas import ADD_TO_CART, PAGE_VIEW, PRODUCT_VIEW, PURCHASE
from clickledger.session import materialize, shuffle_partitions

FUNNEL_STEPS = {"views": PRODUCT_VIEW, "cart_adds": ADD_TO_CART, "purchases": PURCHASE}
DEVICE_DIMENSIONS = ("device_type", "os", "browser")
DIMENSIONS = (*DEVICE_DIMENSIONS, "location")
DEVICE_GROUPINGS = {
    ",".join(dims) or "all": dims
    for n in range(4)
    for dims in combinations(DEVICE_DIMENSIONS, n)
}
GROUPINGS = DEVICE_GROUPINGS | {"location": ("location",)}
ATTRIBUTION_DAYS = 7


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per product at each step of the ordered view, cart add, purchase funnel.

    In event-time order, a session reaches the cart step once its latest cart add is no earlier
    than its first view. The first purchase from then on completes the funnel.
    """
    keys = ["session_id", "product_id"]
    funnel_events = events.filter(
        has(*keys, "event_timestamp") & is_type(*FUNNEL_STEPS.values())
    )
    event_us = F.unix_micros("event_timestamp")
    step_number = F.array_position(
        F.lit(list(FUNNEL_STEPS.values())), F.col("event_type")
    )
    progress = with_window_aggregates(
        funnel_events,
        keys,
        ["event_timestamp", step_number, "log_offset"],
        negated_first_view=running_max(F.when(is_type(PRODUCT_VIEW), -event_us)),
        last_cart=running_max(F.when(is_type(ADD_TO_CART), event_us)),
    )
    first_view = -F.col("negated_first_view")
    carted = F.col("last_cart") >= first_view
    return (
        progress.filter(first_view.isNotNull())
        .groupBy(*keys)
        .agg(
            F.bool_or(carted).alias("carted"),
            F.min(
                F.when(carted & is_type(PURCHASE), (event_us - first_view) / 1e6)
            ).alias("seconds"),
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("viewed"),
            F.count_if("carted").alias("carted"),
            F.count("seconds").alias("purchased"),
            F.avg("seconds").alias("mean_seconds_to_purchase"),
        )
    )


def segment_funnel_cube(events: DataFrame) -> DataFrame:
    """Aggregate users, funnel counts and revenue over a device dimension cube and by location.

    Distinct counts are additive only for ids that occur in a single segment (combination of
    dimensions). Those ids, which include nearly all event ids, are pre-aggregated before rows are
    expanded into the nine grouping sets. Only the remaining ids are tracked individually.
    """
    revenue = events.groupBy(*DIMENSIONS).agg(F.sum(revenue_amount()).alias("revenue"))
    rolled_up = union_by_name(
        _count_members_by_grouping(_count_members_by_segment(events)),
        _expand_grouping_sets(revenue, F.lit(list(GROUPINGS))),
    )
    return rolled_up.groupBy("grouped_by", *DIMENSIONS).agg(
        *(
            sum_or_zero(F.when(F.col("figure") == metric_id, F.col("members"))).alias(
                name
            )
            for metric_id, name in enumerate(["users", *FUNNEL_STEPS])
        ),
        sum_or_zero("revenue").alias("revenue"),
    )


def daily_session_summary(events: DataFrame) -> DataFrame:
    """Summarize sessions by start date: bounces, conversions, spend and exact duration quantiles."""
    start = F.min("event_timestamp")
    end = F.max("event_timestamp")
    sessions = materialize(
        events.filter(has("session_id", "event_timestamp"))
        .groupBy("session_id")
        .agg(
            utc_date(start).alias("start_date"),
            (F.unix_millis(end) - F.unix_millis(start)).alias("duration_ms"),
            F.bool_or(is_type(PURCHASE)).alias("bought"),
            F.sum(revenue_amount()).alias("spent"),
        )
    )
    ranked = with_window_aggregates(
        sessions,
        ["start_date"],
        ["duration_ms", "session_id"],
        place=row_number(),
        of=total(F.lit(1)),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("place") * 100 >= F.col("of") * percent, F.col("duration_ms"))
        )

    return ranked.groupBy("start_date").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("duration_ms") == 0).alias("bounces"),
        F.count_if("bought").alias("buying_sessions"),
        sum_or_zero("spent").alias("total_spent"),
        percentile(50).alias("median_ms"),
        percentile(90).alias("p90_ms"),
    )


def referrer_attribution(
    events: DataFrame, shop_host: str, lookback_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Attribute purchases to the user's last external referrer in the lookback window, or null.

    Touches and purchases are ordered together per user and the last touch is forward-filled,
    which avoids joining each purchase to all earlier touches.
    """
    host = extract_host("referrer_url")
    is_touch = (
        is_type(PAGE_VIEW)
        & has("user_id", "event_timestamp")
        & ~host.isin("", shop_host)
    )
    event_ms = F.unix_millis("event_timestamp")
    touch = F.when(
        is_type(PAGE_VIEW), F.struct(event_ms.alias("time"), host.alias("host"))
    )
    with_last_touch = with_window_aggregates(
        events.filter(is_touch | is_type(PURCHASE)),
        ["user_id"],
        ["event_timestamp", is_type(PURCHASE), "log_offset"],
        touch=previous_non_null(touch),
    )
    within_lookback = event_ms - F.col("touch.time") <= lookback_days * DAY_MS
    return (
        with_last_touch.filter(is_type(PURCHASE))
        .groupBy(F.when(within_lookback, F.col("touch.host")).alias("referrer_host"))
        .agg(
            F.count("*").alias("purchase_rows"),
            F.count_distinct("user_id").alias("buyers"),
            sum_or_zero("total_amount").alias("revenue"),
        )
    )


def _count_members_by_segment(events: DataFrame) -> DataFrame:
    """Return partial distinct counts per segment and metric id (the ``figure`` column).

    Metric 0 counts users and the others count funnel events. An id found in only one segment
    adds 1 to ``members``. Any other id is retained in ``member``, possibly on several rows.

    Event ids are rarely duplicated, so a distinct would only add a shuffle. Hot ids, which are
    too frequent for a single task, bypass the window and are retained in ``member``.
    """
    step = F.coalesce(
        *(F.when(is_type(kind), n) for n, kind in enumerate(FUNNEL_STEPS.values(), 1))
    )

    def select_members(id_col: str, metric_id: Column) -> DataFrame:
        members = events.select(
            *DIMENSIONS, metric_id.alias("figure"), F.col(id_col).alias("member")
        )
        return members.filter(has("figure", "member"))

    # After deduplication, even a hot user id has only one row per segment.
    users = select_members("user_id", F.lit(0)).distinct()
    funnel_events = select_members("event_id", step)
    is_hot = HotKeys.of(funnel_events, "member").is_hot()

    # Rows in the same segment tie, so a member spans segments if any row sorts before or after.
    member_window = Window.partitionBy("member", "figure").orderBy(*DIMENSIONS)
    is_multi_segment = (F.rank().over(member_window) > 1) | (
        F.cume_dist().over(member_window) < 1
    )
    partial_counts = union_by_name(users, funnel_events.filter(~is_hot)).select(
        *DIMENSIONS,
        "figure",
        (F.row_number().over(member_window) == 1).cast("long").alias("members"),
        F.when(is_multi_segment, F.col("member")).alias("member"),
    )
    return union_by_name(partial_counts, funnel_events.filter(is_hot))


def _count_members_by_grouping(segment_counts: DataFrame) -> DataFrame:
    """Return rows whose ``members`` sum to the distinct count per ``figure`` in each group.

    A member's rows, one per device and per location, are colocated before the grouping set
    expansion, so the expanded rows are not shuffled. Rows with a null ``member`` are salted.
    """
    grouping_sets = [
        [*DEVICE_DIMENSIONS, "figure", "member"],
        ["location", "figure", "member"],
    ]
    by_device = F.lit(list(DEVICE_GROUPINGS))
    groupings = F.when(F.col("by_location"), F.lit(["location"])).otherwise(by_device)
    dedup_window = Window.partitionBy(
        "member", "salt", "figure", "grouped_by", *DIMENSIONS
    )
    first_row_flag = (F.row_number().over(dedup_window.orderBy("member")) == 1).cast(
        "long"
    )
    return (
        segment_counts.groupingSets(grouping_sets, *DIMENSIONS, "figure", "member")
        .agg(
            (F.grouping("location") == 0).alias("by_location"),
            F.sum("members").alias("members"),
        )
        .withColumn("salt", F.when(F.isnull("member"), F.hash(*DIMENSIONS)))
        # An explicit partition count stops AQE from coalescing based on pre-expansion sizes.
        .repartition(shuffle_partitions(segment_counts.sparkSession), "member", "salt")
        .transform(_expand_grouping_sets, groupings)
        .withColumn(
            "members", F.when(has("member"), first_row_flag).otherwise(F.col("members"))
        )
    )


def _expand_grouping_sets(rows: DataFrame, groupings: Column) -> DataFrame:
    """Emit each row once per grouping set in ``groupings``, nulling dimensions outside the set."""

    def null_unless_grouped(dimension: str) -> Column:
        grouping_names = [
            name for name, grouping in GROUPINGS.items() if dimension in grouping
        ]
        return F.when(F.col("grouped_by").isin(grouping_names), F.col(dimension))

    exploded = rows.withColumn("grouped_by", F.explode(groupings))
    return exploded.withColumns({dim: null_unless_grouped(dim) for dim in DIMENSIONS})
