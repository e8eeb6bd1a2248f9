import random
import re
from itertools import combinations
from unittest import mock

import pytest

from clickledger.llm import jaccard, queries
from clickledger.llm.census import HASH_BITS
from clickledger.llm.jaccard import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_words,
    table,
    make_dirty_documents,
)
from tests.support import collect_tuples


def shingle_set(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingles, threshold_percent=80):
    return {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    }


def components(shingles):
    component_ids = {doc_id: doc_id for doc_id in shingles}
    edges = brute_force_similar_pairs(shingles)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def borderline_texts():
    """Generate groups of texts of varying length with similarities close to the threshold.

    Also includes one long chain of overlapping texts that are connected transitively.
    """
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one ", "a b c d", "A  b\tc D"]
    for seed, length in enumerate([8, 9, 12, 14, 19, 24, 40, 70, 150, 400] * 2):
        words = generate_words(length, seed)
        for variant in range(9):
            trimmed = words[
                rng.randint(0, length // 8) : length - rng.randint(0, 1 + length // 8)
            ]
            texts.append(
                " ".join(
                    replace_random_words(
                        trimmed, rng.randint(0, length // 60), variant + 9 * seed
                    )
                )
            )
    chain_words = generate_words(200, 99)
    texts += [" ".join(chain_words[start : start + 49]) for start in range(0, 150, 5)]
    rng.shuffle(texts)
    return dict(enumerate(texts, -7))


def test_clusters_match_brute_force(spark, as_if_large):
    texts = borderline_texts()
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    component_ids = components(shingles)
    result_df = jaccard.cluster_near_duplicates(documents(spark, texts))
    assert collect_tuples(result_df) == [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingles)
    ]


@pytest.mark.parametrize(
    "boundary, width, percent", [(0, 5, 80), (30, 2, 60), (500, 5, 80)]
)
def test_finds_all_similar_pairs_for_any_size_boundary(spark, boundary, width, percent):
    texts = borderline_texts()
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    representative_ids = {
        a: min(
            b for b in shingles if b == a or shingles[a] and shingles[b] == shingles[a]
        )
        for a in shingles
    }
    with mock.patch.object(jaccard, "size_boundary", return_value=boundary):
        config = SimilarityConfig(width, percent / 100)
        pairs_df, members_df = jaccard.find_similar_pairs(
            documents(spark, texts), config
        )
    expected = brute_force_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in representative_ids.values()}, percent
    )
    assert collect_tuples(pairs_df) == [
        (*pair, similarity) for pair, similarity in sorted(expected.items())
    ]
    assert (
        dict(collect_tuples(members_df, "doc_id", "representative_id"))
        == representative_ids
    )


@pytest.mark.parametrize(
    "edits", [(0, 1, 2, 3), (3,)], ids=["linked", "just short of linked"]
)
def test_large_near_duplicate_group_requires_few_comparisons(spark, edits):
    words = generate_words(200, 1)
    comparison_counts = []
    original_verify = jaccard._verified
    texts = [
        " ".join(replace_random_words(words, edits[seed % len(edits)], seed))
        for seed in range(600)
    ]

    def verify_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    with mock.patch.object(jaccard, "_verified", verify_spy):
        result_df = jaccard.cluster_near_duplicates(documents(spark, texts))
    shingles = {
        doc_id: frozenset(map(hash, shingle_set(text)))
        for doc_id, text in enumerate(texts)
    }
    assert dict(collect_tuples(result_df, "doc_id", "component_id")) == components(
        shingles
    )
    assert sum(comparison_counts) < 10 * len(texts)


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(rank):
        rows = [
            (size, [rank << HASH_BITS] * (size // 5 + 2)) for size in range(5, 400, 5)
        ]
        return jaccard.size_boundary(
            table(spark, rows, "size long, prefix array<long>")
        )

    assert 0 < compute_boundary(1) < compute_boundary(12) < 400


def test_deduplicates_repeated_rows_and_identical_texts(spark):
    docs_df = make_dirty_documents(spark, " ".join(generate_words(30, 1)))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert list(collect_by_id(deduplicated_df)) == [1]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(assert_matches_its_sql, sample_dir):
    assert_matches_its_sql(queries.near_duplicates, sample_dir)
