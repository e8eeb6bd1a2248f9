"""Batch and streaming readers for file-based logs and tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.schemas import LONG, TABLE_SCHEMAS
from clickledger.sources.filesystem import FileSystem

# By default, Spark silently skips added files more than a week older than the latest one seen.
_FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).filter(F.lit(False))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current contents of the Parquet file or directory at ``path``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream all existing and newly added Parquet files at or below ``path``.

    ``options`` are passed to Spark's file source; ``maxFilesPerTrigger`` rate-limits a backlog.
    """
    if FileSystem(spark, path).is_file(path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.options(**_FILES_OF_ANY_AGE | options).parquet(path)


def stream_lines(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream event messages from text files with one message per line, such as a replay.

    Lines have no offsets, so this is unsuitable for jobs and audits that rely on delivery order.
    """
    lines = spark.readStream.options(**_FILES_OF_ANY_AGE | options).text(input_dir)
    return lines.select(
        F.lit(None).cast(LONG).alias("log_offset"),
        F.lit(0).alias("source_partition"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from the data directory."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a standard table from the data directory."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event log from the data directory."""
    return read_table(spark, data_dir, "raw_events")
