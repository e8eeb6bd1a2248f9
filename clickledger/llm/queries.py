"""Run each corpus operator with default parameters on the full tables in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import warc
from clickledger.llm.chat import build_speaker_examples
from clickledger.llm.decontamination import flag_contamination
from clickledger.llm.frames import materialize_and_cleanup, text_or_empty
from clickledger.llm.jaccard import cluster_near_duplicates
from clickledger.llm.labelers import BASE_ENTITY_TYPES
from clickledger.llm.licenses import scan_licenses
from clickledger.llm.mixing import build_mixture_schedule
from clickledger.llm.personal_data import find_personal_data
from clickledger.llm.quality import assess_quality
from clickledger.llm.repeats import remove_repeats
from clickledger.llm.sharding import assign_shards, build_shard_tree, with_shard
from clickledger.llm.tables import read_corpus_table
from clickledger.session import new_workspace

SHARDS = 40


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture that rebalances sources."""
    return build_mixture_schedule(read_corpus_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return the extracted pages."""
    chunks = warc.build_page_chunks(read_corpus_table(spark, data_dir, "pages"))
    archives = warc.write_archives(chunks, new_workspace(spark, "archives"))
    return warc.extract_archived_pages(warc.read_archives(archives))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and the positions of base phrase matches."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render, encode and mask each conversation once per participant."""
    return build_speaker_examples(read_corpus_table(spark, data_dir, "conversations"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(entity_type: str) -> Column:
        return F.size(
            F.filter(base_spans, lambda span: span["kind"] == entity_type)
        ).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_base_spans(entity_type).alias(f"n_{entity_type}")
            for entity_type in BASE_ENTITY_TYPES
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report which items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assess_quality(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment after adding one more shard.

    ``size`` is the text length in bytes plus 16 bytes of framing. Null text is treated as empty for
    the size and checksum. ``law`` indicates that shard assignment depends only on the key.
    """
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(
        materialize_and_cleanup(doc_metadata), build_shard_tree(SHARDS)
    )
    return with_shard(sharded, build_shard_tree(SHARDS + 1), "grown_shard")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def get_reference_sql(query_name: str) -> str:
    """Return the naive DuckDB SQL reference implementation of the named query.

    Available for ``archive_round_trip``, ``near_duplicates`` and ``repeated_passages``.
    """
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )
