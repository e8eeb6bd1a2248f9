"""Predict a session's conversion probability as of its first add-to-cart event."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import count_type, has, extract_host, is_type
from clickledger.functions.numbers import log_scale, or_zero
from clickledger.functions.times import timestamp_literal
from clickledger.operators.keyed import union_by_name
from clickledger.operators.ordered import with_window_aggregates, sum_before
from clickledger.operators.skew import join_lookup
from clickledger.schemas import ADD_TO_CART, PAGE_VIEW, PRODUCT_VIEW, PURCHASE
from clickledger.session import materialize

# Device types and referrer hosts are hashed, so model size is independent of their cardinality.
HASHED_FEATURES = 4096
REGULARIZATION = 0.002

# Training should stop at the convergence tolerance. Reaching this limit is treated as a failure.
MAX_ITERATIONS = 1000

_USER_HISTORY = {"past_views": PRODUCT_VIEW, "past_purchases": PURCHASE}


def score_carts(events: DataFrame, cut: datetime) -> DataFrame:
    """Train a logistic regression on events before the cutoff ``cut`` and score later sessions.

    A session's features come from its first cart add and from strictly earlier events. Training
    labels use only purchases made before ``cut``.
    """
    valid_events = events.filter(has("event_timestamp"))
    cart_adds = materialize(
        _with_session_history(_first_cart_adds(valid_events, cut), valid_events)
    )
    examples = materialize(_with_features(_with_user_history(cart_adds, valid_events)))
    training = examples.filter(F.col("decided_at") < timestamp_literal(cut))
    to_score = examples.filter(F.col("decided_at") >= timestamp_literal(cut))

    session_count, positive_count = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < positive_count < session_count:
        estimator = LogisticRegression(
            regParam=REGULARIZATION,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-5,
        )
        model = estimator.fit(training)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise RuntimeError(
                f"the regression did not converge in {MAX_ITERATIONS} iterations"
            )
        to_score = model.transform(to_score)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((positive_count + 1) / (session_count + 2))
    return to_score.select(
        "session_id", "decided_at", "bought", probability.alias("probability")
    )


def _first_cart_adds(events: DataFrame, cut: datetime) -> DataFrame:
    """Return each session's first cart add with conversion flags, overall and before ``cut``."""
    event_time = F.col("event_timestamp")
    cart = F.struct(
        event_time.alias("decided_at"),
        "log_offset",
        "user_id",
        "device_type",
        "quantity",
    )
    purchase_time = F.when(is_type(PURCHASE), event_time)
    return (
        events.filter(has("session_id") & is_type(ADD_TO_CART, PURCHASE))
        .groupBy("session_id")
        .agg(
            F.min(F.when(is_type(ADD_TO_CART), cart)).alias("cart"),
            F.max(purchase_time).alias("last"),
            F.max(F.when(event_time < timestamp_literal(cut), purchase_time)).alias(
                "last_known"
            ),
        )
        .filter(has("cart"))
        .selectExpr(
            "session_id",
            "cart.*",
            "(last >= cart.decided_at) IS TRUE AS bought",
            "double((last_known >= cart.decided_at) IS TRUE) AS label",
        )
    )


def _with_session_history(cart_adds: DataFrame, events: DataFrame) -> DataFrame:
    cart_add_times = cart_adds.select("session_id", "decided_at")
    referrer = F.struct("event_timestamp", extract_host("referrer_url").alias("host"))
    history = (
        join_lookup(
            events.filter(is_type(PAGE_VIEW, PRODUCT_VIEW)),
            cart_add_times,
            "session_id",
        )
        .filter("event_timestamp < decided_at")
        .groupBy("session_id")
        .agg(
            count_type(PAGE_VIEW).alias("page_views"),
            count_type(PRODUCT_VIEW).alias("product_views"),
            F.avg(F.when(has("time_spent"), log_scale("time_spent"))).alias("dwell"),
            F.min(F.when(has("referrer_url"), referrer))["host"].alias(
                "first_referrer"
            ),
        )
    )
    return cart_adds.join(history, "session_id", "left")


def _with_user_history(cart_adds: DataFrame, events: DataFrame) -> DataFrame:
    """Add the user's prior view and purchase counts, excluding events with the same timestamp."""
    activity = events.filter(has("user_id") & is_type(*_USER_HISTORY.values())).select(
        "user_id",
        F.col("event_timestamp").alias("decided_at"),
        "log_offset",
        "event_type",
    )
    timeline = with_window_aggregates(
        union_by_name(cart_adds, activity),
        ["user_id"],
        ["decided_at", has("event_type"), "log_offset"],
        **{
            name: sum_before(is_type(event_type).cast("int"))
            for name, event_type in _USER_HISTORY.items()
        },
    )
    return timeline.filter(F.isnull("event_type"))


def _with_features(cart_adds: DataFrame) -> DataFrame:
    count_cols = ("quantity", "page_views", "product_views", *_USER_HISTORY)
    features = {name: log_scale(name) for name in count_cols} | {
        "device_type": F.lower(F.trim("device_type")),
        "first_referrer": F.col("first_referrer"),
        "anonymous": F.isnull("user_id").cast("double"),
        "has_dwell": has("dwell").cast("double"),
        "dwell": or_zero("dwell"),
    }
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    return hasher.transform(cart_adds.withColumns(features)).select(
        "session_id", "decided_at", "bought", "label", "features"
    )
