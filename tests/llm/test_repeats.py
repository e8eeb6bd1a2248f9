import random
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import arrays, queries, repeats, suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    text,
    make_dirty_documents,
)
from tests.support import collect_tuples


def brute_force(texts, length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = [False] * len(data)
        for start, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[start : start + length] = [True] * length
        seen.update(substrings)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": [{"start": span[0], "end": span[-1] + 1} for span in spans],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return results


def overlapping_texts():
    rng = random.Random(2)
    source_text = text(300, 1) + " ñé😀" * 20
    shared_line = text(11, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 49,
        "a" * 50,
        "b" + "a" * 70,
        source_text,
        source_text,
    ]
    texts += [text(20, 3) * 3, text(9_000, 4), text(9_000, 4)[5:] + "!"]
    for seed in range(80):
        starts = [rng.randrange(len(source_text)) for _ in range(3)]
        excerpts = [
            source_text[start : start + rng.choice([30, 49, 50, 51, 120])]
            for start in starts
        ]
        texts.append(
            "|".join([*excerpts, text(5, seed), shared_line, text(5, seed + 100)])
        )
    texts += ["".join(rng.choices("ab", weights=[12, 1], k=200)) for _ in range(20)]
    rng.shuffle(texts)
    return dict(zip(rng.sample(range(-50, 10**12, 10**9), len(texts)), texts))


@pytest.mark.parametrize("length", [50, 9])
def test_remove_repeats_matches_brute_force(spark, length):
    texts = overlapping_texts()
    result_df = repeats.remove_repeats(documents(spark, texts), length)
    assert collect_by_id(result_df) == brute_force(texts, length)


def test_hot_seeds_and_batched_bucket_reads_match_brute_force(spark, as_if_large):
    texts = overlapping_texts()
    with (
        mock.patch.object(repeats, "HOT_SEED_DOCUMENTS", 8),
        mock.patch.object(arrays, "PORTION_BYTES", 4096),
    ):
        assert collect_by_id(
            repeats.remove_repeats(documents(spark, texts))
        ) == brute_force(texts, 50)


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = text(14, 1)[:80]
    result_df = repeats.remove_repeats(
        documents(spark, [full_text[:40], full_text[40:], full_text]).coalesce(1)
    )
    assert [row["removed"] for row in collect_by_id(result_df).values()] == [[], [], []]


def test_duplicate_row_does_not_match_itself(spark):
    body = text(30, 1)
    result_df = repeats.remove_repeats(make_dirty_documents(spark, body))
    assert collect_tuples(result_df, "doc_id", "kept") == [(1, body.encode()), (2, b"")]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()


def sorted_prefixes(data, depth):
    starts = np.arange(len(data) - depth + 1)
    sorted_starts, is_new_prefix = suffixes.sort_suffixes(
        np.frombuffer(data, np.uint8), starts, np.array([len(starts)]), depth
    )
    assert sorted(sorted_starts) == list(starts)
    prefixes = [data[start : start + depth] for start in sorted_starts]
    assert is_new_prefix.sum() == len(set(prefixes))
    return prefixes


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
)
def test_sorts_suffixes_in_byte_order(values, depth):
    prefixes = sorted_prefixes(bytes(values), depth)
    assert prefixes == sorted(prefixes)


def test_detects_hash_collision_and_retries_with_next_base():
    data = bytes(random.Random(1).choices(b"ab", k=300))
    # With base 1, all permutations of a string have the same hash.
    with mock.patch.object(suffixes, "BASES", (1,)), pytest.raises(RuntimeError):
        sorted_prefixes(data, 12)
    with mock.patch.object(suffixes, "BASES", (1, *suffixes.BASES)):
        prefixes = sorted_prefixes(data, 12)
    assert prefixes == sorted(prefixes)


def test_query_matches_reference_sql(assert_matches_its_sql, data_root):
    assert_matches_its_sql(queries.repeated_passages, data_root / "sf0.001")
