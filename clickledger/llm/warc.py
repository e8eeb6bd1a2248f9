"""Read and write WARC archives as DataFrames with one row per chunk of a record's payload.

Each row has the ``record_id``, a zero-based ``chunk_number`` and the chunk's ``data``, along with
the record's header ``fields``, ``http_header`` and ``payload_bytes``. Reads and writes stream one
chunk at a time, so a record may be larger than an executor's memory.

Archives can be stored on any Arrow-supported file system that all executors can access.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.llm.arrays import PORTION_BYTES
from clickledger.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    find_exact_duplicates,
    materialize_and_cleanup,
)
from clickledger.llm.warc_format import read_chunks, write_record
from clickledger.session import release
from clickledger.sources.filesystem import FileSystem

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**28
MIN_REVISIT_BYTES = 100
MANIFEST = "manifest.parquet"

_PAGE_ID_PREFIX = "<urn:clickledger:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_WRITE_COLUMNS = (
    "record_id",
    "chunk_number",
    "fields",
    "http_header",
    "payload_bytes",
    "data",
)
_CHUNK_SCHEMA = (
    "path string, record_id string, chunk_number long,"
    " fields array<struct<name string, value string>>, http_header binary, payload_bytes long,"
    " data binary, running_sha256 string, is_last boolean, verified boolean"
)
_MANIFEST_SCHEMA = "path string, records long, bytes long"


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build chunk rows for one WARC record per page, with its UTF-8 ``html`` as the payload.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the lowest ``page_id``
    becomes a response record, and the rest become revisit records that refer to it and have no
    payload. Null html is treated as empty. A null ``url`` becomes ``about:blank``, and line breaks
    in URLs are percent-encoded. No other columns are read. Rows with a null id are dropped,
    duplicate ids keep the row with the maximum html, and empty input produces no records.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    candidates = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
    digests = materialize_and_cleanup(
        candidates.select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    )
    revisits = materialize_and_cleanup(find_exact_duplicates(digests, "page_id"))
    release(digests)

    is_revisit = F.col("original").isNotNull()
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    header = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.sha2(payload, 256)),
        "WARC-Refers-To": _record_id("original"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    fields = (
        F.struct(F.lit(n).alias("name"), value.alias("value"))
        for n, value in header.items()
    )
    records = pages.join(broadcast_if_small(revisits), "page_id", "left").select(
        _record_id("page_id").alias("record_id"),
        F.filter(F.array(*fields), lambda field: field["value"].isNotNull()).alias(
            "fields"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload))
        .cast("binary")
        .alias("http_header"),
        F.when(is_revisit, F.lit(b"")).otherwise(payload).alias("payload"),
    )
    size = F.length("payload").cast("long")
    chunk_number = F.col("chunk_number")
    last_chunk_number = F.greatest(F.ceil(size / chunk_bytes) - 1, F.lit(0))
    return (
        records.withColumn("payload_bytes", size)
        .withColumn("chunk_number", F.explode(F.sequence(F.lit(0), last_chunk_number)))
        .withColumn(
            "data", F.substring("payload", chunk_number * chunk_bytes + 1, chunk_bytes)
        )
        .select(*_WRITE_COLUMNS)
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Repartition and sort shuffled or stored chunks so each record is contiguous and in order."""
    return chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_number"
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, level: int = 1
) -> DataFrame:
    """Write gzipped archives into a new ``folder`` and return their manifest.

    Raises unless each record's chunks are contiguous and ordered within a partition, as produced
    by ``build_page_chunks``, ``read_archives`` and ``restore_record_order``. The manifest lists
    ``path``, ``records`` and ``bytes`` and is stored in ``folder``. Spark commits it, so it covers
    each record exactly once and excludes orphan files from failed or retried tasks.
    """
    # Without a URI scheme, the path would resolve to each executor's local disk.
    folder = FileSystem(chunks.sparkSession, folder).absolute(folder)
    write = partial(_write_partition, folder, archive_bytes, level)
    chunks.select(*_WRITE_COLUMNS).mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return chunks.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{folder}/{MANIFEST}"
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read chunk rows from the plain or gzipped archives at the URIs in the ``path`` column.

    ``running_sha256`` is the digest of the payload up to and including the chunk. On the final
    chunk (``is_last``), ``verified`` indicates whether the payload matches the digest in its
    header, and is null if there is no digest to check. Raises if an archive is corrupt.
    """
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    paths = archives.select("path").repartition(max(archives.count(), 1))
    return paths.mapInArrow(
        partial(_read_partition, chunk_bytes, to_arrow_schema(schema)), schema
    )


def extract_archived_pages(chunks: DataFrame) -> DataFrame:
    """Extract page metadata from archive chunks, raising if a payload fails digest verification.

    Returns ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``,
    ``record_type`` and, for revisit records, the original page id in ``refers_to``.
    """
    is_revisit = header_field("WARC-Type") == "revisit"
    declared_size = F.regexp_extract(
        F.col("http_header").cast("string"), r"Content-Length: (\d+)", 1
    )
    size = F.when(is_revisit, declared_size.cast("long")).otherwise(
        F.col("payload_bytes")
    )
    digest = (
        F.when(
            is_revisit, F.substring_index(header_field("WARC-Payload-Digest"), ":", -1)
        )
        .when(F.col("verified"), F.col("running_sha256"))
        .otherwise(F.raise_error(F.concat(F.lit("altered payload in "), "record_id")))
    )
    return chunks.where("is_last").select(
        _page_id(F.col("record_id")).alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        _page_id(header_field("WARC-Refers-To")).alias("refers_to"),
    )


def header_field(name: str) -> Column:
    """Return the first value of a WARC header field (case-insensitive), or null if absent."""
    matches = F.filter("fields", lambda field: F.lower(field["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def _record_id(page_id_col: str) -> Column:
    return F.concat(
        F.lit(_PAGE_ID_PREFIX), F.col(page_id_col).cast("string"), F.lit(">")
    )


def _page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, rf"^{_PAGE_ID_PREFIX}(-?\d+)>$", 1).try_cast(
        "long"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_partition(
    folder: str, archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    batch_slices = (
        b.slice(start, 64) for b in batches for start in range(0, len(b), 64)
    )
    chunks = chain.from_iterable(
        batch_slice.to_pylist() for batch_slice in batch_slices
    )
    for archive_first_chunk in chunks:
        name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            f"{root}/{name}", None, PORTION_BYTES
        ) as output:
            for first_chunk in chain([archive_first_chunk], chunks):
                write_record(first_chunk, chunks, output, level)
                record_count += 1
                if (size := output.tell()) >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [f"{folder}/{name}"], "records": [record_count], "bytes": [size]}
        )


def _read_partition(
    chunk_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, fs_path = _resolve_filesystem(path)
        with io.BufferedReader(
            filesystem.open_input_stream(fs_path, None), PORTION_BYTES
        ) as stream:
            is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
            for row in read_chunks(
                gzip.open(stream) if is_gzipped else stream, chunk_bytes
            ):
                rows.append(row | {"path": path})
                size += len(row["data"]) + len(row["http_header"])
                size += sum(
                    len(name) + len(value) for name, value in row["fields"]
                ) + len(path)
                if size >= PORTION_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
