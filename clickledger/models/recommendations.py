"""Product recommendations based on users' item-to-item transitions.

Two products are associated when users interact with them consecutively. This generates one pair
per interaction, regardless of the length of a user's history. A product's score for a user is its
overall popularity share plus its strongest association with a product in that user's history.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import has, is_type
from clickledger.functions.times import timestamp_literal
from clickledger.operators.keyed import union_by_name, top_per_group
from clickledger.operators.ordered import (
    row_number,
    previous_non_null,
    with_window_aggregates,
    total,
)
from clickledger.operators.skew import HotKeys, join_lookup
from clickledger.schemas import ADD_TO_CART, PRODUCT_VIEW, PURCHASE
from clickledger.session import materialize

# An association's confidence is its share of a product's transitions. This smoothing term is
# added to the denominator so that associations with low support get low confidence.
PRIOR_TRANSITIONS = 10

# Candidates for users with very long histories are generated in blocks, spread across tasks.
_RANKS_PER_BLOCK = 1024

_SCORE_DIGITS = 12


def recommend(events: DataFrame, cut: datetime, size: int = 10) -> DataFrame:
    """Return the top ``size`` unseen products for each user active before ``cut``.

    The result is the exact top-k over all candidates and associations. Each recommendation gets
    its score from one ranked list: a seen product's associations, or the popularity ranking. Only
    other recommendations and seen products can outrank it there, so each list is truncated at
    ``size`` plus the user's seen-product count, however many neighbours a product has.
    """
    interactions = events.filter(
        is_type(PRODUCT_VIEW, ADD_TO_CART, PURCHASE)
        & has("user_id", "product_id")
        & (F.col("event_timestamp") < timestamp_literal(cut))
    )
    known = materialize(interactions.select("user_id", "product_id").distinct())
    popularity = _popularity(known)

    associations = join_lookup(
        materialize(_associations(interactions)), popularity, "product_id"
    )
    rank_limits = materialize(
        known.groupBy("user_id").agg((F.count("*") + size).alias("last"))
    )
    associated_candidates = _associated_offers(known, rank_limits, associations)
    popular_candidates = _popular_candidates(rank_limits, popularity)
    scores = (
        union_by_name(
            associated_candidates, popular_candidates, known.withColumn("met", F.lit(1))
        )
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("met").alias("met"))
        .filter("met = 0")
    )
    order_by = [F.desc("score"), "product_id"]
    return top_per_group(scores, ["user_id"], order_by, size, "suggestion_rank").select(
        "user_id", "suggestion_rank", "product_id", "score"
    )


def _popularity(known: DataFrame) -> DataFrame:
    """Compute each product's ``share`` of all user-product pairs and its ``rank`` by that share."""
    user_counts = materialize(known.groupBy("product_id").count())
    ranked = with_window_aggregates(
        user_counts,
        [],
        [-F.col("count"), "product_id"],
        rank=row_number(),
        pairs=total("count"),
    )
    return materialize(
        ranked.selectExpr("product_id", "rank", "count / pairs AS share")
    )


def _associations(interactions: DataFrame) -> DataFrame:
    """Compute the smoothed ``confidence`` of each association from ``source`` to ``product_id``."""
    lagged = with_window_aggregates(
        interactions,
        ["user_id"],
        ["event_timestamp", "log_offset"],
        before=previous_non_null("product_id"),
    )
    pairs = materialize(
        lagged.filter("before <> product_id")
        .groupBy(
            F.least("before", "product_id").alias("a"),
            F.greatest("before", "product_id").alias("b"),
        )
        .agg(F.count_distinct("user_id").alias("moves"))
    )
    transitions = pairs.union(pairs.select("b", "a", "moves")).toDF(
        "source", "product_id", "moves"
    )
    totals = transitions.groupBy("source").agg(F.sum("moves").alias("all_moves"))
    confidence = F.col("moves") / (F.col("all_moves") + PRIOR_TRANSITIONS)
    joined = join_lookup(transitions, totals, "source")
    return joined.select("source", "product_id", confidence.alias("confidence"))


def _associated_offers(
    known: DataFrame, wanted: DataFrame, associations: DataFrame
) -> DataFrame:
    """Return the top associations of each product a user has seen, up to their ``last`` rank."""
    score = F.round(F.col("confidence") + F.col("share"), _SCORE_DIGITS).alias("score")
    scored = materialize(associations.select("source", "product_id", score))
    ranked = with_window_aggregates(
        scored, ["source"], [-F.col("score"), "product_id"], rank=row_number()
    )
    degrees = scored.groupBy("source").agg(F.count("*").alias("degree"))
    sources = join_lookup(known.toDF("user_id", "source"), wanted, "user_id")
    ranks = F.sequence(F.lit(1), F.least("last", "degree"))
    candidate_ranks = materialize(
        HotKeys.of(known, "product_id")
        .on("source")
        .join(sources, degrees)
        .select("user_id", "source", F.explode(ranks).alias("rank"))
    )
    return join_lookup(candidate_ranks, ranked, "source", "rank")


def _popular_candidates(wanted: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the most popular products for each user, up to their ``last`` rank."""
    block_starts = F.explode(F.sequence(F.lit(1), "last", F.lit(_RANKS_PER_BLOCK)))
    blocks = materialize(
        wanted.withColumn("first", block_starts).repartition("user_id", "first")
    )
    ranks = F.sequence(
        "first", F.least("last", F.col("first") + (_RANKS_PER_BLOCK - 1))
    )
    scored = popularity.withColumn("score", F.round("share", _SCORE_DIGITS))
    return join_lookup(
        blocks.select("user_id", F.explode(ranks).alias("rank")), scored, "rank"
    )
