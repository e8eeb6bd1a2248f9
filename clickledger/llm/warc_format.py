"""Stream WARC 1.1 records to and from chunk rows without buffering a whole record in memory."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

MAX_HEADER_BYTES = 2**20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class MalformedArchive(ValueError):
    """Raised when input bytes or rows do not form a valid, complete sequence of WARC records."""


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield each record's chunk rows from an uncompressed stream. Empty payloads yield one row."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchive(f"a record begins with {line[:20]!r}")
        fields = _parse_fields(_read_header(stream, MAX_HEADER_BYTES))
        headers = {name.lower(): value for name, value in fields}
        if not headers.get("content-length", "").isdecimal():
            raise MalformedArchive("a record has no Content-Length")
        length = int(headers["content-length"])
        http_header = b""
        if headers.get("content-type", "").startswith("application/http"):
            http_header = _read_header(stream, min(length, MAX_HEADER_BYTES))
        record = {
            "record_id": headers.get("warc-record-id"),
            "fields": [
                field for field in fields if field[0].lower() != "content-length"
            ],
            "http_header": http_header,
            "payload_bytes": length - len(http_header),
        }
        # Skip verification for revisits and segments, which lack the full payload the digest covers.
        is_complete = (
            headers.get("warc-type") != "revisit"
            and "warc-segment-number" not in headers
        )
        declared_digest = headers.get("warc-payload-digest", "") if is_complete else ""
        for chunk in _read_payload(
            stream, record["payload_bytes"], chunk_bytes, declared_digest
        ):
            yield record | chunk


def write_record(
    first_chunk: Mapping, chunks: Iterator[Mapping], output: BinaryIO, level: int
) -> None:
    """Write a record as one gzip member, consuming the rest of its payload from ``chunks``."""
    if first_chunk["chunk_number"] != 0:
        raise MalformedArchive(
            f"{first_chunk['record_id']} does not begin with its first chunk"
        )
    length = len(first_chunk["http_header"]) + first_chunk["payload_bytes"]
    fields = [f"{field['name']}: {field['value']}" for field in first_chunk["fields"]]
    if any("\r" in field or "\n" in field for field in fields):
        raise MalformedArchive(
            f"a field of {first_chunk['record_id']} holds a line break"
        )
    header = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {length}", "", ""]
    ).encode()
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    output.write(
        compressor.compress(header + first_chunk["http_header"])
        + compressor.compress(first_chunk["data"])
    )
    chunk_number = 1
    remaining_bytes = first_chunk["payload_bytes"] - len(first_chunk["data"])
    while remaining_bytes:
        chunk = next(chunks, None) if remaining_bytes > 0 else None
        if not chunk or (chunk["record_id"], chunk["chunk_number"]) != (
            first_chunk["record_id"],
            chunk_number,
        ):
            raise MalformedArchive(
                f"the chunks of {first_chunk['record_id']} do not make up its payload"
            )
        output.write(compressor.compress(chunk["data"]))
        chunk_number = chunk_number + 1
        remaining_bytes = remaining_bytes - len(chunk["data"])
    output.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the next empty line, stopping after at most ``limit`` bytes."""
    header = bytearray()
    while line := stream.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> list[tuple[str, str]]:
    if not header.endswith((b"\n\r\n", b"\n\n")):
        raise MalformedArchive("a record's header does not end")
    fields = []
    for line in header.decode(errors="replace").rstrip("\r\n").split("\n"):
        if fields and line.startswith((" ", "\t")):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip(" \t\r")))
    return fields


def _read_payload(
    stream: BinaryIO, length: int, chunk_bytes: int, declared_digest: str
) -> Iterator[dict]:
    algorithm, _, expected = (
        declared_digest.lower().replace("sha-", "sha").partition(":")
    )
    hashers = {
        name: hashlib.new(name)
        for name in {"sha256", algorithm}.intersection(_DIGEST_ALGORITHMS)
    }
    for chunk_number, offset in enumerate(range(0, max(length, 1), chunk_bytes)):
        size = min(chunk_bytes, length - offset)
        if len(data := stream.read(size)) < size:
            raise MalformedArchive("the archive ends within a payload")
        for hasher in hashers.values():
            hasher.update(data)
        is_last = offset + size == length
        can_verify = is_last and algorithm in hashers
        yield {
            "chunk_number": chunk_number,
            "data": data,
            "running_sha256": hashers["sha256"].hexdigest(),
            "is_last": is_last,
            "verified": (
                _matches_digest(hashers[algorithm].digest(), expected)
                if can_verify
                else None
            ),
        }


def _matches_digest(digest: bytes, expected: str) -> bool:
    """Return whether ``expected`` is the lowercase hex or Base32 encoding of ``digest``."""
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
