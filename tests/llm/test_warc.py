import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clickledger.llm import queries, warc
from clickledger.llm.warc_format import MalformedArchive, read_chunks, write_record
from tests.llm.corpus import table, text, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def build_warc_record(payload, *fields):
    """Build a synthetic WARC record, formatted as a third-party writer might emit it."""
    header = [
        "WARC/1.0",
        "warc-type: resource",
        *fields,
        f"content-length: {len(payload)}",
    ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def test_chunked_round_trip_preserves_pages(spark, tmp_path, as_if_large):
    bodies = {
        -1: None,
        2: "",
        3: "é" * 49 + "x",
        4: "é" * 49 + "x",
        5: "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n😀\x00",
        6: text(20_000, 1),
        **dict.fromkeys(range(30, 6, -1), "é" * 50),
    }
    urls = [
        None,
        "http://made-up.example/\r\nWARC-Type: forged",
        "http://made-up.example/é",
    ]
    rows = [(page_id, urls[page_id % 3], body) for page_id, body in bodies.items()]
    pages_df = with_conflicting_columns(
        table(spark, [*rows, rows[5], (None, None, "no id")], PAGES_SCHEMA)
    )
    input_chunks_df = warc.build_page_chunks(pages_df, chunk_bytes=999)
    archives_df = warc.write_archives(
        input_chunks_df, f"file://{tmp_path}", archive_bytes=1_000
    )
    chunks_df = warc.read_archives(archives_df, chunk_bytes=64)

    payloads = {
        page_id: (body or "").encode() for page_id, body in sorted(bodies.items())
    }
    assert collect_tuples(warc.extract_archived_pages(chunks_df)) == [
        (
            page_id,
            len(data),
            sha256_hex(data),
            *(("revisit", 7) if page_id > 7 else ("response", None)),
        )
        for page_id, data in payloads.items()
    ]
    stored_payloads = dict.fromkeys(payloads, b"")
    for row in sorted(collect_dicts(chunks_df), key=lambda row: row["chunk_number"]):
        page_id = int(row["record_id"].rstrip(">").rpartition(":")[2])
        stored_payloads[page_id] += row["data"]
        assert len(row["data"]) <= 64 and row["running_sha256"] == sha256_hex(
            stored_payloads[page_id]
        )
    assert stored_payloads == {
        page_id: b"" if page_id > 7 else data for page_id, data in payloads.items()
    }
    assert sum(row["records"] for row in collect_dicts(archives_df)) == len(bodies)


def test_third_party_archives_are_verified_and_can_be_copied_after_shuffle(
    spark, tmp_path
):
    payload = text(100, 1).encode()
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    digest_header = f"WARC-Payload-Digest: sha1:{sha1}"
    (tmp_path / "plain.warc").write_bytes(
        build_warc_record(
            payload,
            "WARC-Record-ID: <a>",
            digest_header,
            "Note: folded\r\n over two lines",
        )
        + build_warc_record(payload + b"!", "WARC-Record-ID: <b>", digest_header)
        + build_warc_record(b"", "WARC-Record-ID: <c>")
    )
    chunks_df = warc.read_archives(
        table(spark, [(f"{tmp_path}/plain.warc",)], "path string"), 50
    )
    shuffled_df = chunks_df.orderBy(F.desc("chunk_number"))
    copied_df = warc.read_archives(
        warc.write_archives(warc.restore_record_order(shuffled_df), f"{tmp_path}/a")
    )
    assert collect_tuples(
        copied_df.select("record_id", "verified", warc.header_field("NOTE"), "data")
    ) == [
        ("<a>", True, "folded over two lines", payload),
        ("<b>", False, None, payload + b"!"),
        ("<c>", None, None, b""),
    ]
    with pytest.raises(PythonException, match="MalformedArchive"):
        warc.write_archives(shuffled_df, f"{tmp_path}/b")


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk_data, num_chunks = bytes(2**16), 512
    header = {
        "record_id": "<a>",
        "fields": [],
        "http_header": b"",
        "payload_bytes": 2**16 * num_chunks,
    }
    chunks = (
        header | {"chunk_number": number, "data": chunk_data}
        for number in range(num_chunks)
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as output:
        write_record(next(chunks), chunks, output, level=1)
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        digests = [chunk["running_sha256"] for chunk in read_chunks(stream, 2**16)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert digests[-1] == sha256_hex(chunk_data * num_chunks) and peak_bytes < 2**21


@pytest.mark.parametrize(
    "damaged",
    [
        build_warc_record(b"payload")[:-8],
        build_warc_record(b"x")[:20],
        b"junk\r\n",
        b"WARC/1.1\r\nA: b\r\n\r\n",
    ],
)
def test_rejects_malformed_archives(damaged):
    with pytest.raises(MalformedArchive):
        list(read_chunks(io.BytesIO(damaged), 4))


def test_empty_input_produces_no_archived_pages(spark, tmp_path):
    archives_df = warc.write_archives(
        warc.build_page_chunks(table(spark, [], PAGES_SCHEMA)), str(tmp_path)
    )
    assert warc.extract_archived_pages(warc.read_archives(archives_df)).isEmpty()


def test_query_matches_reference_sql(assert_matches_its_sql, sample_dir):
    assert_matches_its_sql(queries.archive_round_trip, sample_dir)
