"""Mix sources using temperature sampling, subject to a token budget.

A source's weight is its token share raised to an exponent between 0 (uniform weights) and 1 (the
original corpus distribution). Bisection finds the largest exponent that meets the target entropy,
and increases it if a small source would be repeated too often. Each source then fills its quota
from its blocks, using a new permutation for every epoch.

Tokens are counted as words unless a token count column is provided. A null source is treated as a
regular source. Null text and null or negative counts are treated as 0 tokens, and sources without
tokens get no weight. Only ``doc_id``, ``source`` and the text are read. Rows with a null id are
dropped, duplicate ids keep the text that sorts last, and empty input produces an empty result.
"""

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickledger.llm.frames import (
    constant,
    deduplicate_by_key,
    is_broadcastable,
    qualified_columns,
    materialize_and_cleanup,
)
from clickledger.operators.ordered import with_window_aggregates, sum_before
from clickledger.operators.skew import join_lookup
from clickledger.session import release

# Each pass evaluates all possible midpoints of this many bisection steps in a single aggregation.
BISECTIONS_PER_PASS = 7
PASSES = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling a mixture of sources.

    ``target_entropy`` is a fraction of the entropy of uniform weights. No source is used more than
    ``max_epochs`` times, even if that misses the target. ``budget`` is in tokens and defaults to
    the corpus total. Documents are permuted in blocks of about ``block_tokens`` tokens.
    """

    target_entropy: float = 0.999
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError(
                "the target entropy is a fraction of the greatest possible"
            )
        if (
            min(
                self.max_epochs,
                self.block_tokens,
                1 if self.budget is None else self.budget,
            )
            <= 0
        ):
            raise ValueError(
                "the epochs, the budget and the block size must be positive"
            )


def build_mixture_schedule(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build the sampling schedule, with one row for each time a document is sampled.

    Returns ``doc_id``, ``source``, ``n_tokens``, the zero-based ``epoch``, ``block``, the source's
    ``weight``, ``exponent`` and ``progress``, the fraction of the source's quota consumed before
    the row. Ordering by ``progress`` interleaves the sources so that any contiguous range follows
    the weights. Each source deviates from its quota by at most half a document.
    """
    progress = (F.col("before") / F.col("quota")).alias("progress")
    return _sample_to_quota(deduplicate_by_key(docs), config, token_count).select(
        "doc_id", "source", "n_tokens", "epoch", "block", "weight", "exponent", progress
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each document once per occurrence in the schedule, preserving all columns.

    Each source's sample is a prefix of a hash-based ordering, so documents only need to be joined
    to their source's cutoff. This avoids shuffling the text unless there are too many sources to
    broadcast.
    """
    docs = deduplicate_by_key(docs)
    sort_key = F.struct(*_sampling_order(config))
    cutoffs = _sample_to_quota(docs, config, token_count).groupBy(
        _source_key(), "tokens"
    )
    cutoffs = materialize_and_cleanup(cutoffs.agg(F.max(sort_key).alias("last")))
    keyed_docs = docs.select(
        F.struct(*qualified_columns(docs)).alias("row"),
        "doc_id",
        "source",
        _source_key(),
    )
    row_width = F.coalesce(F.octet_length("key.source"), F.lit(0)) / 8 + 8
    can_broadcast = is_broadcastable(cutoffs, row_width)
    joined = (
        keyed_docs.join(F.broadcast(cutoffs), "key")
        if can_broadcast
        else join_lookup(keyed_docs, cutoffs, "key")
    )
    return (
        joined.withColumn("epoch", F.explode(F.sequence(F.lit(0), "last.epoch")))
        .filter(sort_key <= F.col("last"))
        .select("row.*")
    )


def source_weights(
    source_totals: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``quota`` to each source with ``tokens > 0``.

    Sources are never collected to the driver, so there can be any number of them.
    """
    source_totals = source_totals.filter("tokens > 0")
    n_sources, total_tokens, min_tokens = source_totals.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    budget = config.budget or total_tokens or 0
    exponent = 1.0
    if n_sources and budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{config.max_epochs} epochs of {total_tokens} tokens cannot fill the budget"
        )

    def meets_constraints(candidate: Row) -> bool:
        entropy = (
            math.log(candidate.mass)
            - candidate.exponent * candidate.log_mass / candidate.mass
        )
        smallest_source_epochs = (
            budget * min_tokens ** (candidate.exponent - 1) / candidate.mass
        )
        entropy_within_target = entropy <= config.target_entropy * math.log(n_sources)
        return entropy_within_target and smallest_source_epochs <= config.max_epochs

    if n_sources > 1:
        exponent = _find_min_exponent(source_totals, meets_constraints)
    (normalizer,) = source_totals.agg(F.sum(F.pow("tokens", exponent))).first()
    weight = F.pow("tokens", exponent) / (normalizer or 1.0)
    quota = F.round(weight * budget).cast("long")
    return source_totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _block_id(config: MixtureConfig) -> Column:
    n_blocks = F.ceil(F.col("tokens") / config.block_tokens)
    return F.pmod(F.xxhash64(F.lit(config.seed), "doc_id"), n_blocks)


def _sampling_order(config: MixtureConfig) -> list[Column]:
    """Return sort keys that order by epoch and permute blocks and their documents in each epoch."""
    seed = F.lit(config.seed)
    block_id = _block_id(config)
    block_sort_key = F.xxhash64(seed, "source", "epoch", block_id)
    doc_sort_key = F.xxhash64(seed, "epoch", "doc_id")
    return [F.col("epoch"), block_sort_key, block_id, doc_sort_key, F.col("doc_id")]


def _sample_to_quota(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    """Sample documents epoch by epoch up to each source's quota.

    The ``before`` column holds the source's cumulative token count, excluding the current row.
    """
    raw_count = (
        F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    )
    n_tokens = F.greatest(raw_count.cast("long"), F.lit(0)).alias("n_tokens")
    doc_sizes = materialize_and_cleanup(docs.select("doc_id", "source", n_tokens))
    source_totals = materialize_and_cleanup(
        doc_sizes.groupBy(_source_key()).agg(F.sum("n_tokens").alias("tokens"))
    )
    weighted_docs = join_lookup(
        doc_sizes.select("*", _source_key()),
        source_weights(source_totals, config),
        "key",
    )
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div tokens)"))
    candidates = materialize_and_cleanup(
        weighted_docs.filter("quota > 0")
        .withColumn("epoch", F.explode(epochs))
        .drop("key")
    )
    release(doc_sizes, source_totals)
    with_running_totals = with_window_aggregates(
        candidates, ["source"], _sampling_order(config), before=sum_before("n_tokens")
    )
    in_full_epoch = (F.col("epoch") + 1) * F.col("tokens") <= F.col("quota")
    midpoint_within_quota = 2 * F.col("before") + F.col("n_tokens") <= 2 * F.col(
        "quota"
    )
    sampled = with_running_totals.fillna(0, "before").filter(
        in_full_epoch | midpoint_within_quota
    )
    return sampled.withColumn("block", _block_id(config))


def _find_min_exponent(
    source_totals: DataFrame, predicate: Callable[[Row], bool]
) -> float:
    """Find the smallest exponent between 0 and 1 that satisfies ``predicate``, or 1 if none does.

    Bisection is valid because entropy and repetition both decrease as the exponent increases.
    """
    low, high, n_intervals = 0.0, 1.0, 2**BISECTIONS_PER_PASS
    raw_weight = F.pow("tokens", "exponent")
    for _ in range(PASSES):
        step = (high - low) / n_intervals
        midpoints = constant(
            [low + step * n for n in range(1, n_intervals)], "array<double>"
        )
        candidates = sorted(
            source_totals.withColumn("exponent", F.explode(midpoints))
            .groupBy("exponent")
            .agg(
                F.sum(raw_weight).alias("mass"),
                F.sum(raw_weight * F.log("tokens")).alias("log_mass"),
            )
            .collect()
        )
        low += step * bisect_left(candidates, True, key=predicate)
        high = low + step
    return high
