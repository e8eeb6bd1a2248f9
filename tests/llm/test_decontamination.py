import math
import random
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from clickledger.llm import decontamination, queries
from clickledger.llm.decontamination import MatchConfig, find_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_words,
    table,
    text,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support import collect_dicts, stored_rows, collect_tuples

PREAMBLE = "which of the following statements is true"
ITEMS = {n: text(size, n) for n, size in enumerate([5, 16, 17, 32, 33, 64, 90], 1)}
ITEMS |= {n: f"{PREAMBLE} {text(12, n)}" for n in range(10, 16)}


def make_benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id long, text string"))


def words_of(body):
    return re.findall(r"[^\W_]+", (body or "").lower())


def shingles_of(words):
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def best_similarities(texts, items):
    """Brute-force the best window similarity per document and item, keeping scores >= 0.8."""
    shingles_by_item = {
        item_id: shingles_of(words_of(body)) for item_id, body in items.items()
    }
    frequencies = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )

    def sum_idf(shingles):
        return sum(
            math.log1p(len(items) / frequencies[shingle]) for shingle in shingles
        )

    best_scores = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        for item_id, item_shingles in shingles_by_item.items():
            size = len(words_of(items[item_id]))
            for start in range(max(len(words) - size, 0) + 1):
                score = sum_idf(
                    item_shingles & shingles_of(words[start : start + size])
                ) / sum_idf(item_shingles)
                best_scores[doc_id, item_id] = max(
                    best_scores.get((doc_id, item_id), 0), score
                )
    return {pair: score for pair, score in best_scores.items() if score >= 0.8}


def make_contaminated_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        f"{PREAMBLE} {text(40, 77)}",
        ITEMS[2],
        f"{ITEMS[3]} {ITEMS[4]}",
    ]
    for seed, item in enumerate(list(ITEMS.values()) * 3):
        texts.append(
            f"{text(seed * 7 % 130, 100 + seed)} {item} {text(seed % 3 * 20, 200 + seed)}"
        )
    texts.append(ITEMS[5].upper().replace(" ", ",\n"))
    texts += [
        " ".join(
            replace_random_words(generate_words(90, 7), 1, seed)
            + generate_words(9, seed)
        )
        for seed in range(8)
    ]
    return [*texts, " ".join(generate_words(90, 7)[:45] + generate_words(60, 8))]


def test_finds_injected_items_with_exact_similarity(spark, as_if_large):
    texts = make_contaminated_texts()
    ignored_items = [(1, ITEMS[1]), (20, None), (21, "too short"), (None, text(40, 77))]
    benchmark_df = make_benchmark(spark, [*ITEMS.items(), *ignored_items])
    matches = collect_dicts(find_passages(documents(spark, texts), benchmark_df))
    similarities = {
        (row["doc_id"], row["item_id"]): row["similarity"] for row in matches
    }
    assert similarities == pytest.approx(best_similarities(texts, ITEMS))
    for row in matches:
        if row["similarity"] == 1:
            window = words_of(texts[row["doc_id"]])[row["first_word"] :][
                : row["n_words"]
            ]
            assert (window, row["distance"]) == (words_of(ITEMS[row["item_id"]]), 0)


def test_document_shorter_than_item_uses_single_window(spark):
    words = ITEMS[6].split()
    texts = [
        *map(" ".join, (words[:-1], words[2:], words[:30] + words[31:], words[:40]))
    ]
    matches = collect_by_id(
        find_passages(documents(spark, texts), make_benchmark(spark, ITEMS.items()))
    )
    similarities = {
        (doc_id, row["item_id"]): row["similarity"] for doc_id, row in matches.items()
    }
    assert similarities == pytest.approx(best_similarities(texts, ITEMS))
    assert {doc_id: row["n_words"] for doc_id, row in matches.items()} == {
        0: 63,
        1: 62,
        2: 63,
    }


def test_recall_for_truncated_items_just_above_threshold(spark):
    items = {n: text(19 + n % 12 * 5, 300 + n) for n in range(120)}
    texts = []
    for n, words in enumerate(map(str.split, items.values())):
        num_dropped = (len(words) - 5) // 5
        truncated = words[num_dropped:] if n % 2 else words[:-num_dropped]
        texts.append(
            " ".join(
                generate_words(15, 500 + n) + truncated + generate_words(15, 700 + n)
            )
        )
    expected = {
        (n, n)
        for n, body in enumerate(texts)
        if best_similarities([body], {n: items[n]})
    }
    matches_df = find_passages(
        documents(spark, texts), make_benchmark(spark, items.items())
    )
    pairs = set(collect_tuples(matches_df, "doc_id", "item_id"))
    assert len(expected) == len(items) and pairs <= expected
    assert len(pairs) >= 0.9 * len(expected)


def test_tile_pruning_preserves_results(spark):
    docs_df = documents(spark, make_contaminated_texts())
    benchmark_df = make_benchmark(spark, ITEMS.items())
    lenient_config = MatchConfig(shingle_words=3, threshold=0.4)

    def get_all_tiles(texts_df, *_):
        last_tile = F.expr("int(size(split(text, '[ \\n]')) div stride)")
        strided_df = texts_df.withColumn(
            "stride", F.explode(F.lit([8, 16, 32, 64, 128]))
        )
        return strided_df.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), last_tile))
        ).drop("text")

    matches_with_pruning = collect_tuples(
        find_passages(docs_df, benchmark_df, lenient_config)
    )
    with mock.patch.object(decontamination, "_promising_tiles", get_all_tiles):
        assert (
            collect_tuples(find_passages(docs_df, benchmark_df, lenient_config))
            == matches_with_pruning
        )


@pytest.mark.parametrize("radius, blocks", [(11, 6), (3, 4), (8, 3)])
def test_block_join_finds_each_pair_within_hamming_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    item_hashes = [rng.getrandbits(60) for _ in range(10)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(60), n % 14)) for n in range(700)
    )
    window_hashes = [rng.choice(item_hashes) ^ mask for mask in flip_masks]
    windows_df, items_df = (
        table(spark, enumerate(values), f"{key} long, fingerprint long").selectExpr(
            "*", "9 size"
        )
        for key, values in (("start", window_hashes), ("part", item_hashes))
    )
    matches_df = decontamination.join_within_radius(
        windows_df, items_df, MatchConfig(radius=radius, blocks=blocks)
    )
    pairs = (
        (w, i, (a ^ b).bit_count())
        for w, a in enumerate(window_hashes)
        for i, b in enumerate(item_hashes)
    )
    assert collect_tuples(matches_df, "start", "part", "distance") == [
        p for p in pairs if p[2] <= radius
    ]


def test_finds_very_long_item_in_duplicate_rows(spark):
    item = text(2_048, 1)
    docs_df = make_dirty_documents(spark, f"{text(1_000, 2)} {item}").union(
        documents(spark, {3: "clean"})
    )
    clean_df = decontamination.decontaminate(
        docs_df, make_benchmark(spark, [(1, item)])
    )
    assert (clean_df.columns, list(collect_by_id(clean_df))) == (docs_df.columns, [3])


def test_empty_benchmark_flags_no_documents(spark):
    result_df = decontamination.flag_contamination(
        documents(spark, [None, ITEMS[2]]), make_benchmark(spark, [])
    )
    assert collect_tuples(result_df) == [(0, False, [], 0.0), (1, False, [], 0.0)]


def test_query_finds_benchmark_items_in_sample(
    spark, sample_dir, sample_texts, assert_native
):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_native(result_df)
    benchmark_rows = stored_rows(sample_dir, "benchmark")
    items = {row["item_id"]: " ".join(words_of(row["text"])) for row in benchmark_rows}
    rows = collect_by_id(result_df)
    for doc_id, body in sample_texts.items():
        normalized = " ".join(words_of(body))
        assert rows[doc_id]["item_ids"] == sorted(
            n for n in items if items[n] in normalized
        )
    assert any(row["contaminated"] for row in rows.values())
