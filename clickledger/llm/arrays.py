"""Flat NumPy views of Arrow batches for vectorized byte- and word-level processing in a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size to bound a task's temporary arrays.
PORTION_BYTES = 2**20

# Bytes of packed batches that a task buffers before merging rows for the same bucket.
PACK_BUFFER_BYTES = 2**24

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into chunks with about ``PORTION_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        split_points = run_starts(np.cumsum(sizes) // PORTION_BYTES).tolist()
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` between consecutive ``offsets``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the ``dtype`` value starting at each byte offset of ``data``."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return np.ndarray((count,), dtype, data, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 bytes of several texts, with their offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters converted to lowercase."""
        return Texts(
            self.data + self.between("A", "Z").view(np.uint8) * np.uint8(32),
            self.bounds,
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through CR)."""
        return ~self.between("\t", "\r") & (self.data != ord(" "))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal true runs in ``mask``, and per-text run offsets."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, eight bytes at a time. Spans must be non-empty."""
        blocks = sliding_view(np.append(self.data, np.zeros(8, np.uint8)), "<u8")

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            salt = remaining.view(np.uint64) * ODD_MULTIPLIER
            return splitmix64((blocks[positions] << excess_bits) + salt)

        hashes = hash_blocks(starts, ends - starts)
        if len(long_spans := np.flatnonzero(ends - starts > 8)):
            counts = (ends[long_spans] - starts[long_spans] - 1) // 8
            positions = np.repeat(starts[long_spans], counts) + 8 * concat_ranges(
                np.ones_like(counts), counts
            )
            tail_hashes = hash_blocks(
                positions, np.repeat(ends[long_spans], counts) - positions
            )
            hashes[long_spans] += np.add.reduceat(
                tail_hashes, counts_to_offsets(counts)[:-1]
            )
        return hashes


def pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records already sorted by bucket into one row per bucket, one binary field per column.

    Shuffling many small records as a single row avoids per-row overhead.
    """
    starts = run_starts(bucket_ids)
    offsets = np.append(starts, len(bucket_ids))
    fields = {
        name: to_binary_array(values, offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[starts].astype(np.int32), **fields})


def coalesce_packed_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge ``pack_buckets`` rows by bucket so they stay large even when there are many buckets."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= PACK_BUFFER_BYTES:
            yield _merge_packed_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _merge_packed_batches(buffer)


def _merge_packed_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    packed = pa.concat_batches(batches).sort_by("bucket")
    starts = run_starts(packed["bucket"].to_numpy())
    columns = {"bucket": packed["bucket"].take(starts)}
    for name in packed.column_names[1:]:
        field = Texts.of(packed[name])
        columns[name] = to_binary_array(
            field.data, field.bounds[np.append(starts, len(packed))]
        )
    return pa.record_batch(columns)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_column(
    packed: pa.Table | pa.RecordBatch, name: str, dtype: type
) -> np.ndarray:
    """Unpack one column of ``pack_buckets`` output into a flat array."""
    return np.frombuffer(b"".join(packed[name].to_pylist()), dtype)


def argsort_by_bucket(
    keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort hashed ``keys`` by bucket, and the sorted bucket ids."""
    bucket_ids = (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    bucket_ids = bucket_ids.astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order]
