"""Tests for the corpus operators' shared DataFrame helpers and CLI."""

from unittest import mock

from pyspark.sql import functions as F

from clickledger.llm import frames
from clickledger.llm.__main__ import main
from tests.support import get_physical_plan, collect_tuples


def test_broadcasts_only_within_size_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with mock.patch.object(frames, "MAX_BROADCAST_VALUES", 10):
        right_dfs = [
            frames.broadcast_if_small(spark.range(num_rows)) for num_rows in (10, 11)
        ]
    plans = [
        get_physical_plan(spark.range(99).join(right_df, "id"))
        for right_df in right_dfs
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_skewed_duplicate_group_is_balanced_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9_000).withColumn(
        "digest", F.expr("if(id % 3 = 1, -1, id)")
    )
    duplicates_df = frames.find_exact_duplicates(skewed_df, "id")
    partition_counts = collect_tuples(
        duplicates_df.groupBy(F.spark_partition_id(), "original").count()
    )
    assert {original for _, original, _ in partition_counts} == {1}
    assert sum(count for *_, count in partition_counts) == 2_999
    assert max(count for *_, count in partition_counts) < 1_000


def test_cli_runs_query(spark, sample_dir, sample_texts, tmp_path):
    main(["shard_placement", "--data", sample_dir, "--output", f"{tmp_path}/placed"])
    assert spark.read.parquet(f"{tmp_path}/placed").count() == len(sample_texts)
