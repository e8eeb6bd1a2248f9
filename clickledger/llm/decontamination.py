"""Detect benchmark items in documents using SimHash over sliding windows of each item's length.

Every item, and every window with the same word count, is fingerprinted (Charikar, 2002).
Fingerprints are split into blocks. Any two within the Hamming radius nearly match in at least one
block (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012),
so a join on blocks finds all such pairs. A candidate matches if the window contains enough of the
item's shingles by weight, where shingles are weighted by inverse document frequency across items.

Windows are generated within overlapping tiles of a document. A tile is pruned only if the total
weight of its benchmark shingles, across all items, is too low for any window to match. Pruning
cannot change the result, and it reduces the cost of a clean document to one lookup per word. A
document shorter than an item is treated as a single window.

Words are lowercased runs of letters and digits. Null texts never match. Items with a null id or
shorter than one shingle are ignored, and duplicate items count once. Only the id and text columns
are read. Documents with a null id are dropped, and duplicate ids resolve to the lexicographically
greatest text. If either input is empty there are no matches. Only built-in expressions are used.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import or_zero
from clickledger.llm.frames import (
    broadcast_if_small,
    constant,
    deduplicate_by_key,
    materialize_and_cleanup,
    get_document_texts,
    exclude_documents,
)
from clickledger.operators.skew import join_lookup
from clickledger.session import release, shuffle_partitions

# SimHash votes for each fingerprint bit are counted in lanes, with several packed into one long.
LANE_BITS = 12
LANES = 5
FINGERPRINT_BITS = LANE_BITS * LANES
_LANE_ONES = sum(1 << LANE_BITS * lane for lane in range(LANES))

# Longer items are split into equal parts so that a tile's vote counts cannot overflow a lane.
MAX_ITEM_WORDS = 1024

_ROUNDING_TOLERANCE = 1e-9
_TILE_KEYS = ("doc_id", "stride", "tile")


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    The fingerprints, indexed in ``blocks`` blocks, must differ in at most ``radius`` bits. The
    window must also contain at least ``threshold`` of the item's total shingle weight, using
    shingles of ``shingle_words`` words.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    blocks: int = 6

    def __post_init__(self):
        if self.shingle_words < 1 or self.radius < 0 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the shingle size, the radius or the threshold is out of range"
            )
        if self.blocks < 2 or FINGERPRINT_BITS % self.blocks:
            raise ValueError(
                f"two or more blocks must divide {FINGERPRINT_BITS} bits evenly"
            )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best window for each matching ``doc_id`` and ``item_id`` pair.

    Includes its ``similarity``, Hamming ``distance``, zero-based ``first_word`` and ``n_words``.
    Ties are broken by lowest distance, then by earliest position.
    """
    return _match_passages(get_document_texts(docs), benchmark, config)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``item_ids`` and highest ``similarity``."""
    texts = get_document_texts(docs)
    matches = (
        _match_passages(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.collect_list("item_id").alias("items"), F.max("similarity").alias("best")
        )
    )
    return texts.join(matches, "doc_id", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(docs, find_passages(docs, benchmark, config))


def join_within_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join ``windows`` to each item ``part`` whose ``fingerprint`` is within the Hamming radius.

    ``items`` must be materialized. Only rows with the same ``size`` match, and each pair is
    returned once with its ``distance``.
    """
    width = FINGERPRINT_BITS // config.blocks
    block_radius = config.radius // config.blocks
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flipped in range(block_radius + 1)
        for bits in combinations(range(width), n_flipped)
    ]

    def split_blocks(bits: Column) -> list[Column]:
        shifts = range(0, FINGERPRINT_BITS, width)
        return [
            F.shiftright(bits, shift).bitwiseAND(2**width - 1).cast("int")
            for shift in shifts
        ]

    def explode_blocks(df: DataFrame) -> DataFrame:
        blocks = F.array(*split_blocks(F.col("fingerprint")))
        df = df.select("*", F.posexplode(blocks).alias("block", "bits"))
        # Hash join lookups are fastest when all join keys can be packed into a single long.
        return df.withColumns(
            {name: F.col(name).cast("short") for name in ("size", "block")}
        )

    index = (
        explode_blocks(items.select("part", "size", "fingerprint"))
        .withColumn("flip", F.explode(constant(flip_masks, "array<int>")))
        .withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip")))
        .select("part", "size", "block", "bits", F.col("fingerprint").alias("wanted"))
    )
    differing_bits = F.col("fingerprint").bitwiseXOR(F.col("wanted"))
    return (
        explode_blocks(windows)
        .join(broadcast_if_small(index), ["size", "block", "bits"])
        .withColumn("distance", F.bit_count(differing_bits))
        .filter(F.col("distance") <= config.radius)
        .drop("block", "bits", "wanted")
        .distinct()
    )


def _match_passages(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = materialize_and_cleanup(_split_benchmark_items(benchmark, config))
    weights = materialize_and_cleanup(_shingle_weights(items))
    candidate_tiles = materialize_and_cleanup(_promising_tiles(texts, weights, config))
    tiles = materialize_and_cleanup(_extract_tile_words(texts, candidate_tiles))
    candidates = join_within_radius(_fingerprint_windows(tiles, items), items, config)
    passages = materialize_and_cleanup(_verified(candidates, tiles, weights, config))
    release(items, weights, candidate_tiles, tiles)
    return passages


def _tokenize_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingle_hash(words: Column, first: Column, config: MatchConfig) -> Column:
    return F.xxhash64(
        *(F.get(words, first + offset) for offset in range(config.shingle_words))
    )


def _shingle_starts(words: Column, config: MatchConfig) -> Column:
    """Return the zero-based start index of every shingle, or null if there are too few words."""
    last_start = F.size(words) - config.shingle_words
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _distinct_shingles(words: Column, config: MatchConfig) -> Column:
    starts = _shingle_starts(words, config)
    return F.array_distinct(
        F.transform(starts, lambda first: _shingle_hash(words, first, config))
    )


def _simhash_votes(word: Column, shift: int) -> Column:
    """Extract every ``LANE_BITS``-th bit of a word's hash, starting at ``shift``, one per lane."""
    return F.shiftright(F.xxhash64(word), shift).bitwiseAND(_LANE_ONES)


def _simhash_fingerprint(votes: list[Column], size: Column) -> Column:
    """Build a fingerprint by setting each bit that has a majority vote among ``size`` words."""
    # After adding the bias, a lane's top bit is set if and only if its count is a strict majority.
    top_bit = LANE_BITS - 1
    bias = (2**top_bit - 1 - F.shiftright(size, 1)).cast("long") * _LANE_ONES
    majority_bits = (
        F.shiftright((counts + bias).bitwiseAND(_LANE_ONES << top_bit), top_bit - shift)
        for shift, counts in enumerate(votes)
    )
    return reduce(lambda acc, bits: acc.bitwiseOR(bits), majority_bits)


def _split_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item ``part``. ``stride`` is its ``size`` rounded up to a power of two."""
    words = F.col("words")
    size = F.size("words")
    part_number = F.col("number")
    n_parts = F.ceil(size / MAX_ITEM_WORDS)
    start, end = (
        F.floor(size * i / n_parts).cast("int") for i in (part_number - 1, part_number)
    )

    def sum_votes(shift: int) -> Column:
        return F.aggregate(
            words,
            F.lit(0).cast("long"),
            lambda acc, word: acc + _simhash_votes(word, shift),
        )

    return (
        benchmark.select("item_id", _tokenize_words().alias("words"))
        .filter(F.col("item_id").isNotNull() & (size >= config.shingle_words))
        .withColumn("number", F.explode(F.sequence(F.lit(1), n_parts)))
        .select("item_id", F.slice(words, start + 1, end - start).alias("words"))
        .distinct()
        .select(
            "item_id",
            F.xxhash64("item_id", words).alias("part"),
            size.alias("size"),
            F.pow(2, F.length(F.bin(size - 1))).cast("int").alias("stride"),
            _simhash_fingerprint([sum_votes(s) for s in range(LANE_BITS)], size).alias(
                "fingerprint"
            ),
            _distinct_shingles(words, config).alias("shingles"),
        )
    )


def _shingle_weights(items: DataFrame) -> DataFrame:
    """Compute each shingle's ``share`` of the total IDF weight of its ``part``."""
    shingles = items.select(
        "item_id", "part", "stride", F.explode("shingles").alias("shingle")
    )
    idf = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("part"))
    return (
        join_lookup(shingles, idf, "shingle").withColumn("share", share).drop("weight")
    )


def _promising_tiles(
    texts: DataFrame, weights: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the tiles that could contain a matching window. Tile n spans strides n and n + 1."""
    max_shares = weights.groupBy("shingle", "stride").agg(F.max("share").alias("share"))
    words = F.col("words")
    tile_index = F.expr("int(first div stride)")
    return (
        texts.select("doc_id", _tokenize_words().alias("words"))
        .withColumn("first", F.explode(_shingle_starts(words, config)))
        .select(
            "doc_id",
            "first",
            _shingle_hash(words, F.col("first"), config).alias("shingle"),
        )
        .join(broadcast_if_small(max_shares), "shingle")
        .withColumn("tile", F.explode(F.array(tile_index - 1, tile_index)))
        .filter("tile >= 0")
        .groupBy(*_TILE_KEYS)
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= config.threshold - 2 * _ROUNDING_TOLERANCE)
        .drop("share")
    )


def _extract_tile_words(texts: DataFrame, tiles: DataFrame) -> DataFrame:
    doc_tiles = tiles.groupBy("doc_id").agg(
        F.collect_list(F.struct("stride", "tile")).alias("tiles")
    )
    words = F.slice(
        "words", F.col("tile") * F.col("stride") + 1, 2 * F.col("stride") - 1
    )
    return (
        texts.join(broadcast_if_small(doc_tiles, 2 * F.size("tiles") + 1), "doc_id")
        .select("doc_id", "tiles", _tokenize_words().alias("words"))
        .select("doc_id", "words", F.inline("tiles"))
        .select(*_TILE_KEYS, words.alias("words"))
    )


def _fingerprint_windows(tiles: DataFrame, items: DataFrame) -> DataFrame:
    """Fingerprint each window that has an item's ``size`` and starts in its tile's first stride.

    Vote prefix sums are computed once per tile. A window's votes are the difference of two sums.
    """
    sizes = items.groupBy("stride").agg(F.collect_set("size").alias("sizes"))
    prefix_window = (
        Window.partitionBy(*_TILE_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = (
        F.sum(_simhash_votes(F.col("word"), shift)).over(prefix_window)
        for shift in range(LANE_BITS)
    )
    vote_fields = [f"votes_{shift}" for shift in range(LANE_BITS)]
    prefix_sums = F.struct(
        "place",
        *(or_zero(total).alias(field) for field, total in zip(vote_fields, sums)),
    )
    # Append a sentinel word so that the final prefix sum includes the last real word.
    words = F.posexplode(F.array_append("words", "")).alias("place", "word")
    votes = [F.col("after")[field] - F.col("before")[field] for field in vote_fields]
    length = F.least("size", F.size("sums") - 1 - F.col("start"))
    # Make the fingerprint non-nullable so that a null filter below the join does not recompute it.
    fingerprint = or_zero(_simhash_fingerprint(votes, length))
    return (
        tiles.repartition(shuffle_partitions(tiles.sparkSession), *_TILE_KEYS)
        .select(*_TILE_KEYS, words)
        .select(*_TILE_KEYS, prefix_sums.alias("before"))
        .groupBy(*_TILE_KEYS)
        .agg(F.sort_array(F.collect_list("before")).alias("sums"))
        # Safe to broadcast: one row per power of two, at most ``MAX_ITEM_WORDS`` sizes in total.
        .join(F.broadcast(sizes), "stride")
        .select(
            "*",
            F.posexplode(F.slice("sums", 1, F.col("stride"))).alias("start", "before"),
        )
        .withColumn("size", F.explode("sizes"))
        .filter((length == F.col("size")) | F.expr("tile = 0 AND start = 0"))
        .withColumn("after", F.col("sums")[F.col("start") + length])
        .select(*_TILE_KEYS, "start", "size", fingerprint.alias("fingerprint"))
    )


def _verified(
    candidates: DataFrame, tiles: DataFrame, weights: DataFrame, config: MatchConfig
) -> DataFrame:
    """Verify candidates by weighted shingle overlap and keep the best per document and item."""
    first_word = (F.col("tile") * F.col("stride") + F.col("start")).cast("long")
    window_keys = ("doc_id", "part", "distance", "first_word", "size")
    sort_key = F.struct(
        -F.col("similarity"), "distance", "first_word", F.col("size").alias("n_words")
    )
    return (
        candidates.join(tiles, list(_TILE_KEYS))
        .withColumn("first_word", first_word)
        .withColumn("words", F.slice("words", F.col("start") + 1, F.col("size")))
        .withColumn("size", F.size("words"))
        .select(
            *window_keys,
            F.explode(_distinct_shingles(F.col("words"), config)).alias("shingle"),
        )
        .join(broadcast_if_small(weights.drop("stride")), ["part", "shingle"])
        .groupBy("item_id", *window_keys)
        .agg(F.round(F.sum("share"), 12).alias("similarity"))
        .filter(F.col("similarity") >= config.threshold - _ROUNDING_TOLERANCE)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min(sort_key).alias("best"))
        .select("*", "best.distance", "best.first_word", "best.n_words")
        .drop("best")
    )
