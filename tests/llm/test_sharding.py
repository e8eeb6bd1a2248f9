import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from clickledger.llm import queries
from clickledger.llm.sharding import Node, assign_shards, build_shard_tree, with_shard
from tests.llm.corpus import collect_by_id, documents, make_dirty_documents
from tests.support import collect_dicts, collect_tuples

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    """Count keys per (old shard, new shard) pair when switching between two shard trees."""
    keys_df = spark.range(NUM_KEYS).toDF("doc_id")
    assignments_df = with_shard(with_shard(keys_df, old_tree, "old"), new_tree, "new")
    return {
        (old, new): count
        for old, new, count in collect_tuples(
            assignments_df.groupBy("old", "new").count()
        )
    }


def shard_sizes_after(move_counts):
    sizes = Counter()
    for (_, new), count in move_counts.items():
        sizes[new] += count
    return sizes


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 4, 6, 19, 40, 45])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark, shards):
    move_counts = count_shard_moves(
        spark, build_shard_tree(shards), build_shard_tree(shards + 1)
    )
    assert all(new in (old, shards) for old, new in move_counts)
    assert {old for old, new in move_counts if new == shards} == set(range(shards))
    expected_sizes = dict.fromkeys(range(shards + 1), NUM_KEYS / (shards + 1))
    assert shard_sizes_after(move_counts) == pytest.approx(expected_sizes, rel=0.15)


def test_shard_sizes_follow_weights_and_keys_move_only_to_upweighted_region(spark):
    move_counts = count_shard_moves(
        spark, build_shard_tree(12, 2, 2), build_shard_tree(12, 2, 2, weights={5: 3.0})
    )
    expected_sizes = dict.fromkeys(range(12), NUM_KEYS / 14) | {5: 3 * NUM_KEYS / 14}
    assert shard_sizes_after(move_counts) == pytest.approx(expected_sizes, rel=0.1)
    assert all(old == new or new // 4 == 1 for old, new in move_counts)


def test_reweighting_within_rack_moves_keys_only_within_rack(spark):
    move_counts = count_shard_moves(
        spark,
        build_shard_tree(12, 2, 2),
        build_shard_tree(12, 2, 2, weights={4: 0.5, 5: 1.5}),
    )
    assert {pair for pair in move_counts if pair[0] != pair[1]} == {(4, 5)}


def test_removing_shard_moves_only_its_documents(spark):
    def remove_shard(node):
        children = tuple(map(remove_shard, node.children))
        return replace(
            node, children=children, shard=None if node.shard == 5 else node.shard
        )

    move_counts = count_shard_moves(
        spark, build_shard_tree(12, 2, 2), remove_shard(build_shard_tree(12, 2, 2))
    )
    assert {pair for pair in move_counts if pair[0] != pair[1]} == {
        (5, n) for n in range(12) if n != 5
    }


def test_large_shard_slots_are_contiguous_and_independent_of_partitioning(
    spark, eager_splitting
):
    keys_df = spark.range(3_000).toDF("doc_id")
    assignments = collect_by_id(assign_shards(keys_df, build_shard_tree(3)))
    assert_contiguous_slots(assignments.values())
    assert (
        collect_by_id(assign_shards(keys_df.repartition(5), build_shard_tree(3)))
        == assignments
    )


def test_assign_shards_preserves_all_rows_and_columns(spark):
    docs_df = make_dirty_documents(spark, "text").selectExpr("*", "'old' AS shard")
    sharded_df = assign_shards(docs_df, build_shard_tree(40))
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    rows = collect_dicts(sharded_df)
    assert (len(rows), len({(row["doc_id"], row["shard"]) for row in rows})) == (5, 3)
    assert_contiguous_slots(rows)
    assert assign_shards(documents(spark, []), build_shard_tree(40)).isEmpty()


def test_rejects_invalid_trees(spark):
    unbalanced_tree = Node.over(
        "root", [Node("a", shard=0), Node.over("rack", [Node("b", shard=1)])]
    )
    for tree in (unbalanced_tree, Node.over("root", [Node("vacant")])):
        with pytest.raises(ValueError):
            with_shard(documents(spark, []), tree)


def test_query_returns_placement_size_and_checksum_per_document(
    spark, sample_dir, sample_texts, assert_native
):
    result_df = queries.shard_placement(spark, sample_dir)
    assert_native(result_df)
    rows = collect_by_id(result_df)
    assert_contiguous_slots(rows.values())
    assert {row["shard"] for row in rows.values()} == set(range(40))
    for doc_id, body in sample_texts.items():
        row, data = rows[doc_id], body.encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        assert row["grown_shard"] in (row["shard"], 40)
