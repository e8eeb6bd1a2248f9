"""Exact, size-aware Jaccard similarity join on word shingles.

Two sets that meet the threshold share at least ``SUBSET_SIZE`` shingles in their prefixes, which
hold the rarest shingles of each set. Following Deng, Tao and Li ("Overlap Set Similarity Joins with
Theoretical Guarantees", 2018), a small set generates candidates by enumerating all prefix subsets
of that size, while a large set scans the inverted list of each prefix shingle and counts matches.
The boundary between small and large sets is chosen to minimize the estimated cost. Every candidate
pair is verified against the full sets. Shingles are compared by their 57-bit hashes.

Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
width yields a single shingle containing all its words. Null or blank texts have no shingles and
never match. Only ``doc_id`` and ``text`` are read. Rows with a null id are dropped, duplicate ids
keep the text that sorts last, and empty input produces an empty result.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    ODD_MULTIPLIER,
    Texts,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)
from clickledger.llm.census import HASH_BITS, find_shared_tokens
from clickledger.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    find_exact_duplicates,
    materialize_and_cleanup,
    get_document_texts,
    exclude_documents,
)
from clickledger.operators.graphs import connected_components
from clickledger.operators.skew import HotKeys, join_lookup
from clickledger.session import release

# Subsets are shingle pairs. For thresholds above 0.5, distinct matching sets always share a pair.
SUBSET_SIZE = 2

# Sets of at least this size always scan inverted lists, which bounds the size of the cost table.
ALWAYS_LARGE = 4096

# Switch to a full scan of the inverted lists once it costs at most this many steps per entry.
STEPS_PER_ENTRY = 4

# Each shared shingle of a set toggles one bit in these long columns. The Hamming distance between
# two bitmaps is a lower bound on the number of shingles in which the sets differ
# (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold lies above 0.5 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the cluster.

    Clusters are the exact connected components of the similarity graph, but sets that are already
    connected are not compared. Each inverted list is first compared against a single pivot, which
    connects a cluster of near duplicates in linear time. All candidate pairs that still span
    different components are then checked.
    """
    sets, duplicates, distinct_sets = _build_shingle_sets(docs, similarity)
    entries = _build_signature_entries(distinct_sets, similarity)
    hot_keys = HotKeys.of(entries, "signature")
    components = distinct_sets.select(F.col("doc_id").alias("node"), "doc_id").limit(0)
    labeled_entries = entries.withColumn("component", F.col("doc_id"))
    steps = float("inf")
    for iteration in count():
        edges = _verified(
            _pairs_with_pivots(labeled_entries, hot_keys, iteration),
            distinct_sets,
            similarity,
        )
        components = _merge_components(components, edges)
        labeled_entries = _with_component(entries, "doc_id", components)
        previous_steps = steps
        steps = _steps_per_entry(labeled_entries)
        if steps <= STEPS_PER_ENTRY or (iteration and steps > previous_steps / 2):
            break
    edges = _verified(
        _pairs_across_components(labeled_entries, hot_keys), distinct_sets, similarity
    )
    components = _merge_components(components, edges)
    release(entries, distinct_sets)
    members = _with_component(
        _assign_representatives(sets, duplicates), "representative_id", components
    )
    return members.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a document-to-representative mapping.

    The first DataFrame holds pairs of representatives, with ``doc_id < partner_id``, and their
    ``jaccard`` similarity. The second maps each ``doc_id`` to its ``n_shingles`` and
    ``representative_id``, the minimum id with the same set. The number of pairs is quadratic in
    the number of distinct near duplicates; use ``cluster_near_duplicates`` if only the clusters
    are needed.
    """
    sets, duplicates, distinct_sets = _build_shingle_sets(docs, similarity)
    entries = _build_signature_entries(distinct_sets, similarity)
    singleton_entries = entries.withColumn("component", F.col("doc_id"))
    pairs = _pairs_across_components(
        singleton_entries, HotKeys.of(entries, "signature")
    )
    similar_pairs = _verified(pairs, distinct_sets, similarity)
    release(entries, distinct_sets)
    return similar_pairs, _assign_representatives(sets, duplicates)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns."""
    docs = deduplicate_by_key(docs)
    clusters = cluster_near_duplicates(docs, similarity)
    return exclude_documents(
        docs,
        materialize_and_cleanup(
            clusters.filter("doc_id != component_id").select("doc_id")
        ),
    )


def shingles(width: int, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the offsets delimiting each text."""
    texts = texts.lowered()
    starts, ends, word_offsets = texts.runs(texts.in_word())
    n_words = np.diff(word_offsets)
    # Zero padding stops shingles from crossing texts and completes a short text's only shingle.
    padded_offsets = counts_to_offsets(n_words + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = texts.hashes(
        starts, ends
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return splitmix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), counts_to_offsets(n_shingles)


def size_boundary(prefixed_sets: DataFrame) -> int:
    """Return the cost-minimizing set size at which the join switches to inverted list scans.

    Enumeration costs one step per subset. Scanning a list costs one step plus log2 of its length,
    since the pivot passes prune long lists before they are scanned.
    """
    prefix_length = F.size("prefix").cast("long")
    scan_cost = prefix_length + _sum_log_frequencies("prefix")
    cost_deltas = sorted(
        prefixed_sets.filter(F.col("size") < ALWAYS_LARGE)
        .groupBy("size")
        .agg(F.sum(prefix_length * (prefix_length - 1) / 2 - scan_cost))
        .collect()
    )
    boundaries = [0, *(size + 1 for size, _ in cost_deltas)]
    return min(
        zip(accumulate((delta for _, delta in cost_deltas), initial=0), boundaries)
    )[1]


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all sets, exact duplicates, and distinct sets with enough shared shingles to match."""
    threshold_num, threshold_den = similarity.ratio
    shingled_docs = find_shared_tokens(
        get_document_texts(docs), partial(shingles, similarity.shingle_words)
    )
    size = F.col("n_tokens")
    n_shared = F.size("shared").cast("long")
    can_match = (size > 0) & (threshold_den * n_shared >= threshold_num * size)
    digest = F.unhex(F.sha2(F.col("shared").cast("string"), 256))
    sets = materialize_and_cleanup(
        shingled_docs.select(
            "doc_id",
            size.alias("size"),
            F.when(can_match, F.col("shared")).alias("shared"),
            F.when(can_match & (n_shared == size), digest).alias("digest"),
        )
    )
    duplicates = materialize_and_cleanup(
        find_exact_duplicates(sets.filter(F.col("digest").isNotNull()), "doc_id")
    )
    candidate_sets = sets.filter(F.col("shared").isNotNull()).drop("digest")
    return (
        sets,
        duplicates,
        materialize_and_cleanup(exclude_documents(candidate_sets, duplicates)),
    )


def _assign_representatives(sets: DataFrame, duplicates: DataFrame) -> DataFrame:
    return sets.join(broadcast_if_small(duplicates), "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("original", "doc_id").alias("representative_id"),
    )


def _build_signature_entries(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one row per set and signature, where a signature is a prefix shingle or prefix subset.

    ``probing`` entries look up partners of equal or smaller size. ``indexed`` entries are looked up
    by larger sets and need a shorter prefix. A candidate pair requires ``SUBSET_SIZE`` ``hits``.
    ``reach`` is the maximum partner size for which the shingles from the signature onward can
    still meet the threshold (positional filter). The combined ``leeway`` of two matching sets is an
    upper bound on the number of shared shingles in which they differ.
    """
    threshold_num, threshold_den = similarity.ratio
    size = F.col("size")
    n_shared = F.size("shared").cast("long")
    first_pos = F.col("first")
    second_pos = F.col("second")

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        return (n_shared - min_overlap + SUBSET_SIZE).cast("int")

    def build_entries(
        df: DataFrame,
        signature: Column,
        last_pos: Column,
        hits: int,
        is_probing: Column,
    ):
        max_overlap = F.least(n_shared, n_shared - first_pos + SUBSET_SIZE - hits)
        return df.withColumn("overlap", max_overlap).select(
            signature.alias("signature"),
            "doc_id",
            "size",
            "commonness",
            *_BITMAP_COLUMNS,
            (
                size
                * ((threshold_den - threshold_num) / (threshold_den + threshold_num))
                - (size - n_shared)
                + 1e-6
            ).alias("leeway"),
            F.expr(
                f"overlap * {threshold_den + threshold_num} div {threshold_num} - size"
            ).alias("reach"),
            (
                last_pos
                < prefix_length(2 * threshold_num, threshold_den + threshold_num)
            ).alias("indexed"),
            is_probing.alias("probing"),
            F.lit(hits).alias("hits"),
        )

    prefixed_sets = sets.withColumn(
        "prefix", F.slice("shared", 1, prefix_length(threshold_num, threshold_den))
    )
    boundary = size_boundary(prefixed_sets)
    enriched_sets = prefixed_sets.withColumns(_build_bitmap_columns()).withColumn(
        "commonness", _sum_log_frequencies("shared") / size
    )
    prefix_tokens = enriched_sets.select(
        "*", F.posexplode("prefix").alias("first", "token")
    )
    token_pairs = prefix_tokens.filter(size < boundary).select(
        "*", F.posexplode("prefix").alias("second", "other")
    )
    subset_entries = build_entries(
        token_pairs.filter(first_pos < second_pos),
        F.xxhash64("token", "other"),
        second_pos,
        SUBSET_SIZE,
        F.lit(True),
    )
    scan_tokens = prefix_tokens.filter(threshold_den * size >= threshold_num * boundary)
    token_entries = build_entries(
        scan_tokens, F.col("token"), first_pos, 1, size >= boundary
    )
    return materialize_and_cleanup(
        subset_entries.union(token_entries).filter("indexed OR probing")
    )


def _sum_log_frequencies(tokens_col: str) -> Column:
    """Sum the log2 document frequencies of the tokens in an array column."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        tokens_col, zero, lambda acc, token: acc + F.shiftright(token, HASH_BITS)
    )


def _build_bitmap_columns() -> dict[str, Column]:
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def build_segment(index: int) -> Column:
        segment_tokens = F.filter(
            "shared",
            lambda token: F.shiftright(token, 6) % len(_BITMAP_COLUMNS) == index,
        )
        masks = F.transform(
            segment_tokens,
            lambda t: F.call_function("shiftleft", one, (t % 64).cast("int")),
        )
        return F.aggregate(masks, zero, lambda acc, mask: acc.bitwiseXOR(mask))

    return {name: build_segment(index) for index, name in enumerate(_BITMAP_COLUMNS)}


def _pairs_with_pivots(
    entries: DataFrame, hot_keys: HotKeys, iteration: int
) -> DataFrame:
    """Generate candidates by pairing each entry with the pivot of its inverted list.

    The first iteration picks the set with the highest ``commonness``; later ones pick by hash.
    """
    sort_key = (
        F.xxhash64("doc_id", F.lit(iteration)) if iteration else -F.col("commonness")
    )
    pivot = F.struct(
        sort_key.alias("preference"),
        F.col("doc_id").alias("partner_id"),
        F.col("size").alias("partner_size"),
        F.col("reach").alias("partner_reach"),
        F.col("component").alias("partner_component"),
    )
    pivots = (
        entries.filter("indexed").groupBy("signature").agg(F.min(pivot).alias("pivot"))
    )
    joined = hot_keys.join(entries, pivots.select("signature", "pivot.*"))
    return _filter_by_min_hits(joined.filter(_is_candidate_pair()))


def _pairs_across_components(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return all candidate pairs whose sets are in different components.

    Each probe is first joined to per-component summaries of its inverted list, and then only to
    the members of components it could match. The size and bitmap filters prune most other pairs
    before their rows are generated.
    """
    filter_cols = ("component", "size", "reach", "leeway", *_BITMAP_COLUMNS)
    indexed = entries.filter("indexed").select(
        "signature",
        F.col("doc_id").alias("partner_id"),
        *(F.col(name).alias(f"partner_{name}") for name in filter_cols),
    )
    component_summaries = indexed.groupBy("signature", "partner_component").agg(
        F.min("partner_size").alias("partner_size"),
        *(F.max(name).alias(name) for name in ("partner_reach", "partner_leeway")),
        *(
            F.bit_and(f"partner_{name}").alias(f"all_{name}")
            for name in _BITMAP_COLUMNS
        ),
        *(F.bit_or(f"partner_{name}").alias(f"any_{name}") for name in _BITMAP_COLUMNS),
    )
    probes = hot_keys.join(entries.filter("probing"), component_summaries).filter(
        _is_candidate_pair() & _passes_bitmap_filter("all", "any")
    )
    probes = probes.select(*entries.columns, "partner_component")
    joined = join_lookup(indexed, probes, "signature", "partner_component")
    partner_sorts_first = F.expr(
        "partner_size < size OR partner_size = size AND partner_id < doc_id"
    )
    return _filter_by_min_hits(
        joined.filter(
            partner_sorts_first
            & _is_candidate_pair()
            & _passes_bitmap_filter("partner", "partner")
        )
    )


def _passes_bitmap_filter(and_prefix: str, or_prefix: str) -> Column:
    """Check that the number of bits differing from every partner's bitmap is within the leeway."""
    bit_count_exprs = (
        f"bit_count(~{b} & {and_prefix}_{b} | {b} & ~{or_prefix}_{b})"
        for b in _BITMAP_COLUMNS
    )
    return F.expr(f"{' + '.join(bit_count_exprs)} <= leeway + partner_leeway")


def _is_candidate_pair() -> Column:
    passes_size_filter = F.expr("partner_size <= reach AND size <= partner_reach")
    return passes_size_filter & (F.col("component") != F.col("partner_component"))


def _filter_by_min_hits(matches: DataFrame) -> DataFrame:
    hit_counts = matches.groupBy("doc_id", "partner_id").agg(
        F.sum("hits").alias("hits")
    )
    return hit_counts.filter(F.col("hits") >= SUBSET_SIZE).drop("hits")


def _steps_per_entry(entries: DataFrame) -> float:
    """Return an upper bound on the mean number of other components indexed in an entry's list."""
    component_stats = entries.groupBy("signature", "component").agg(
        F.count("*").alias("entries"), F.bool_or("indexed").alias("indexed")
    )
    signature_stats = component_stats.groupBy("signature").agg(
        F.sum("entries").alias("entries"), F.count_if("indexed").alias("components")
    )
    (steps,) = signature_stats.selectExpr(
        "try_divide(sum(1D * entries * components), sum(entries))"
    ).first()
    return steps or 0.0


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize and return the candidate ``pairs`` that meet the Jaccard threshold."""
    threshold_num, threshold_den = similarity.ratio
    pairs = materialize_and_cleanup(pairs)
    partner_sets = sets.toDF("partner_id", "partner_size", "partner_shared")
    joined = HotKeys.of(pairs, "partner_id").join(
        join_lookup(pairs, sets, "doc_id"), partner_sets
    )
    intersection_size = F.size(F.array_intersect("shared", "partner_shared")).cast(
        "long"
    )
    union_size = F.col("size") + F.col("partner_size") - intersection_size
    similar_pairs = materialize_and_cleanup(
        joined.filter(
            threshold_den * intersection_size >= threshold_num * union_size
        ).select(
            F.least("doc_id", "partner_id").alias("doc_id"),
            F.greatest("doc_id", "partner_id").alias("partner_id"),
            (intersection_size / union_size).alias("jaccard"),
        )
    )
    release(pairs)
    return similar_pairs


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge ``edges`` into ``components``. Both inputs are released and cannot be read again."""
    merged = connected_components(
        components.union(edges.drop("jaccard")).toDF("src", "dst")
    )
    release(components, edges)
    return merged


def _with_component(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    component_lookup = broadcast_if_small(components.toDF(key, "component"))
    return df.join(component_lookup, key, "left").withColumn(
        "component", F.coalesce("component", key)
    )
