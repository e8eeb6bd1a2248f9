"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes a session, the previous stage's output and the data directory, which also holds
the ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.

Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the
maximum text value. Ids stay unique until mixing intentionally repeats documents. The first stage
drops null and empty texts. Other null values and extra columns pass through, except that sharding
overwrites ``shard`` and ``slot``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from clickledger.llm.decontamination import decontaminate
from clickledger.llm.frames import materialize_and_cleanup
from clickledger.llm.jaccard import drop_near_duplicates
from clickledger.llm.mixing import mix_documents
from clickledger.llm.quality import drop_low_quality
from clickledger.llm.queries import SHARDS
from clickledger.llm.sharding import assign_shards, build_shard_tree
from clickledger.llm.tables import read_corpus_table
from clickledger.session import release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or have anomalous statistics."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a position (``slot``) within that shard."""
    return assign_shards(docs, build_shard_tree(SHARDS))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs
