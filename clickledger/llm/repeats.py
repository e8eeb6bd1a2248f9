"""Exact substring deduplication: remove passages that also occur in a document with a lower ID.

In a suffix array, suffixes that share their first ``min_bytes`` bytes are adjacent. The array is
built in independent buckets. Each suffix has a *seed* (minimizer), the substring with the lowest
hash in its first ``min_bytes`` bytes, so matching suffixes have the same seed. Consecutive suffixes
usually share a seed and are shuffled together as one *segment* of text. A counting pass avoids
shuffling segments whose seed occurs in only one document, and exact duplicate documents are
detected by digest. Neither optimization changes the result.

Texts are processed as UTF-8 bytes and null text is treated as empty. Matches never cross document
boundaries, repeats within a single document are kept, and all matching uses the original input.
Only ``doc_id`` and ``text`` are read. Rows with a null ID are dropped, duplicate IDs resolve to the
maximum text, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    ODD_MULTIPLIER,
    Texts,
    to_binary_array,
    counts_to_offsets,
    coalesce_packed_batches,
    argsort_by_bucket,
    to_list_array,
    sliding_view,
    pack_buckets,
    split_batches,
    concat_ranges,
    run_starts,
    splitmix64,
    segment_sums,
    unpack_column,
)
from clickledger.llm.census import HASH_BITS, HASH_MASK, find_shared_tokens
from clickledger.llm.frames import (
    broadcast_if_small,
    find_exact_duplicates,
    materialize_and_cleanup,
    get_document_texts,
    exclude_documents,
)
from clickledger.llm.suffixes import MAX_DEPTH, sort_suffixes
from clickledger.session import release, shuffle_partitions

SEGMENTS_PER_BUCKET = 2**13

# A seed that occurs in this many documents is a hot key and would skew its bucket.
HOT_SEED_DOCUMENTS = SEGMENTS_PER_BUCKET // 4

# Seeds are computed in blocks of this many suffixes; an offset within a block fits in the mask.
_BLOCK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)

# A segment is ``count`` consecutive suffixes of a document, beginning at ``start``. The i-th suffix
# has key ``key - i``, which combines its seed with the seed's offset in the suffix.
_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("key", "<i4"), ("count", "<i2")]
)
_PACKED_SCHEMA = "bucket int, segments binary, text binary"
_SPAN_SCHEMA = "doc_id long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` bytes that occur in an earlier document.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive ``end``)
    and the ``kept`` bytes. A span boundary may split a multi-byte character.
    """
    if not 8 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"a repeat must be between 8 and {MAX_DEPTH} bytes long")
    texts = get_document_texts(docs)
    long_texts = texts.filter(F.octet_length("text") >= min_bytes)
    digests = materialize_and_cleanup(
        long_texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    duplicates = materialize_and_cleanup(find_exact_duplicates(digests, "doc_id"))
    release(digests)
    spans = _find_repeated_spans(exclude_documents(long_texts, duplicates), min_bytes)

    is_duplicate = F.col("original").isNotNull()
    empty_array = F.array().cast("array<long>")
    starts = F.when(is_duplicate, F.array(F.lit(0))).otherwise(
        F.coalesce("starts", empty_array)
    )
    ends = F.when(is_duplicate, F.array(F.octet_length("text"))).otherwise(
        F.coalesce("ends", empty_array)
    )
    return (
        texts.join(spans, "doc_id", "left")
        .join(broadcast_if_small(duplicates), "doc_id", "left")
        .select("doc_id", "text", starts.alias("starts"), ends.alias("ends"))
        .mapInArrow(
            lambda batches: map(_remove_spans, split_batches(batches)), _RESULT_SCHEMA
        )
    )


@dataclass(frozen=True)
class Segments:
    """Segment ``records`` and the ``text`` covering the first ``depth`` bytes of each suffix."""

    records: np.ndarray
    text: np.ndarray
    depth: int

    @classmethod
    def cut(
        cls, records: np.ndarray, data: np.ndarray, positions: np.ndarray, depth: int
    ):
        """Extract the segments that start at ``positions`` in ``data``."""
        return cls(
            records,
            data[concat_ranges(positions, records["count"] + (depth - 1))],
            depth,
        )

    @property
    def bounds(self) -> np.ndarray:
        return counts_to_offsets(self.records["count"] + (self.depth - 1))

    def take(self, selection: np.ndarray) -> "Segments":
        return self.cut(
            self.records[selection], self.text, self.bounds[:-1][selection], self.depth
        )

    def extended(self, packed: pa.RecordBatch) -> "Segments":
        """Return these segments concatenated with those in a packed batch."""
        records = np.concatenate(
            [self.records, unpack_column(packed, "segments", _SEGMENT_DTYPE)]
        )
        return Segments(
            records, np.append(self.text, Texts.of(packed["text"]).data), self.depth
        )

    def suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one record per suffix, and each suffix's start position in the text."""
        counts = self.records["count"]
        suffix_records = np.repeat(self.records, counts)
        offsets = concat_ranges(np.zeros(len(counts), int), counts)
        suffix_records["start"] += offsets
        suffix_records["key"] -= offsets
        suffix_records["count"] = 1
        return suffix_records, concat_ranges(self.bounds[:-1], counts)

    def repeated(self) -> np.ndarray:
        """Flag suffixes whose first ``depth`` bytes match a suffix with a lower document ID."""
        counts = self.records["count"]
        positions = concat_ranges(self.bounds[:-1], counts)
        keys = concat_ranges(-self.records["key"].astype(np.int64), counts)
        keyed_positions = np.sort(keys << 32 | positions)
        group_sizes = np.diff(
            run_starts(keyed_positions >> 32), append=len(keyed_positions)
        )
        candidates = keyed_positions[np.repeat(group_sizes > 1, group_sizes)] & (
            2**32 - 1
        )
        is_repeat = np.zeros(len(self.text), bool)
        if len(candidates):
            sorted_suffixes, is_run_start = sort_suffixes(
                self.text, candidates, group_sizes[group_sizes > 1], self.depth
            )
            doc_ids = np.repeat(self.records["doc_id"], np.diff(self.bounds))[
                sorted_suffixes
            ]
            min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))
            is_repeat[sorted_suffixes] = (
                doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]
            )
        return is_repeat[positions]

    def runs(self, mask: np.ndarray) -> np.ndarray:
        """Return one record per run of consecutive suffixes selected by ``mask``."""
        suffixes = Texts(mask, counts_to_offsets(self.records["count"]))
        starts, ends, bounds = suffixes.runs(mask)
        records = np.repeat(self.records, np.diff(bounds))
        records["start"] += starts - np.repeat(suffixes.bounds[:-1], np.diff(bounds))
        records["count"] = ends - starts
        return records


def _find_repeated_spans(texts: DataFrame, depth: int) -> DataFrame:
    """Return span ``starts`` and ``ends`` for each document with repeats. Spans may overlap."""

    def extract_seeds(batch_texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        positions, _, seeds, _ = _find_segments(batch_texts, depth)
        return seeds, np.searchsorted(positions, batch_texts.bounds)

    def find_bucket_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _find_bucket_repeats(batches, depth):
            start = records["start"].astype(np.int64)
            end = start + records["count"] + depth - 1
            yield pa.record_batch(
                {"doc_id": records["doc_id"].copy(), "start": start, "end": end}
            )

    shared_seeds = materialize_and_cleanup(
        find_shared_tokens(texts, extract_seeds).filter(F.size("shared") > 0)
    )
    (num_segments,) = shared_seeds.agg(F.sum(F.size("shared"))).first()
    min_buckets = 2 * shuffle_partitions(texts.sparkSession)
    num_buckets = max(min_buckets, (num_segments or 0) // SEGMENTS_PER_BUCKET)
    spans = materialize_and_cleanup(
        texts.join(shared_seeds, "doc_id")
        .mapInArrow(
            lambda batches: coalesce_packed_batches(
                _partition_segments(batches, depth, num_buckets)
            ),
            _PACKED_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(find_bucket_spans, _SPAN_SCHEMA)
        .groupBy("doc_id")
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
    )
    release(shared_seeds)
    return spans


def _find_segments(texts: Texts, depth: int) -> tuple[np.ndarray, ...]:
    """Return the start position, suffix count, seed hash and seed offset of each segment."""
    seed_bytes = max(8, depth // 16 * 8)
    window_size = depth - seed_bytes + 1
    positions, seed_positions = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block_start in range(0, len(texts.data) - depth + 1, _BLOCK_SIZE):
        block = texts.data[block_start : block_start + _BLOCK_SIZE + depth - 1]
        minima = _rolling_hashes(block, seed_bytes) & ~_POSITION_MASK
        minima |= np.arange(len(minima), dtype=np.uint64)
        width = 1
        while step := min(width, window_size - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        is_start = np.append(True, minima[1:] != minima[:-1])
        is_start[
            texts.bounds[
                (texts.bounds >= block_start)
                & (texts.bounds < block_start + len(minima))
            ]
            - block_start
        ] = True
        positions.append(block_start + np.flatnonzero(is_start))
        seed_positions.append(
            block_start + (minima[is_start] & _POSITION_MASK).view(np.int64)
        )
    positions, seed_positions = np.concatenate(positions), np.concatenate(
        seed_positions
    )
    text_ends = texts.bounds[np.searchsorted(texts.bounds, positions, side="right")]
    counts = np.minimum(
        np.diff(positions, append=len(texts.data)), text_ends - depth + 1 - positions
    )
    positions, seed_positions, counts = (
        values[counts > 0] for values in (positions, seed_positions, counts)
    )
    return (
        positions,
        counts,
        texts.hashes(seed_positions, seed_positions + seed_bytes),
        seed_positions - positions,
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a fast hash of each ``width``-byte window. Only the high bits are well mixed."""
    chunks = sliding_view(data, "<u8").copy()
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes += chunks[offset : offset + len(hashes)]
        hashes *= ODD_MULTIPLIER
    return hashes


def _partition_segments(
    batches: Iterator[pa.RecordBatch], depth: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed batches of the segments whose seed is in ``shared``, bucketed by seed."""
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        positions, counts, seeds, seed_offsets = _find_segments(texts, depth)
        shared_seeds = batch["shared"].flatten().to_numpy().view(np.uint64)
        match_indices = pc.index_in(
            seeds & HASH_MASK, pa.array(shared_seeds & HASH_MASK)
        )
        log_doc_freqs = (
            pc.take(shared_seeds >> np.uint64(HASH_BITS), match_indices)
            .fill_null(0)
            .to_numpy()
        )
        row_indices = np.searchsorted(texts.bounds, positions, side="right") - 1
        records = np.empty(len(positions), _SEGMENT_DTYPE)
        records["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
        records["start"] = positions - texts.bounds[row_indices]
        records["key"] = seeds.view(np.int64) + seed_offsets
        records["count"] = counts

        is_hot = 2.0**log_doc_freqs >= HOT_SEED_DOCUMENTS
        for indices in _batch_indices(np.flatnonzero((log_doc_freqs > 0) & ~is_hot)):
            order, bucket_ids = argsort_by_bucket(seeds[indices], num_buckets)
            indices = indices[order]
            yield _pack_segments(
                Segments.cut(records[indices], texts.data, positions[indices], depth),
                bucket_ids,
            )
        for indices in _batch_indices(np.flatnonzero(is_hot)):
            hot_segments = Segments.cut(
                records[indices], texts.data, positions[indices], depth
            )
            yield from _partition_hot_segments(hot_segments, num_buckets)


def _partition_hot_segments(
    segments: Segments, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate hot segments map-side, then bucket the remaining suffixes by prefix hash.

    Suffixes already identified as repeats are sent to separate buckets without their text.
    """
    is_repeat = segments.repeated()
    suffix_records, positions = (values[~is_repeat] for values in segments.suffixes())
    prefix_hashes = Texts(segments.text, segments.bounds).hashes(
        positions, positions + segments.depth
    )
    order, bucket_ids = argsort_by_bucket(prefix_hashes, num_buckets)
    remaining = Segments.cut(
        suffix_records[order], segments.text, positions[order], segments.depth
    )
    yield _pack_segments(remaining, bucket_ids)

    known_repeats = segments.runs(is_repeat)
    order, bucket_ids = argsort_by_bucket(
        splitmix64(known_repeats["doc_id"].astype(np.uint64)), num_buckets
    )
    packed = pack_buckets(
        -1 - bucket_ids.astype(np.int32), segments=known_repeats[order]
    )
    yield packed.append_column("text", pa.repeat(b"", len(packed)))


def _batch_indices(indices: np.ndarray) -> list[np.ndarray]:
    """Split indices into batches to limit how much text is copied at once.

    Periodic text can produce one segment per byte.
    """
    batch_size = 4 * SEGMENTS_PER_BUCKET
    return [
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    ]


def _pack_segments(segments: Segments, bucket_ids: np.ndarray) -> pa.RecordBatch:
    bounds = segments.bounds[np.append(run_starts(bucket_ids), len(bucket_ids))]
    packed = pack_buckets(bucket_ids, segments=segments.records)
    return packed.append_column("text", to_binary_array(segments.text, bounds))


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[np.ndarray]:
    """Yield records for the repeated suffixes in one bucket, sorting it batch by batch.

    A segment carries over only if one of its suffixes is still the earliest occurrence, so memory
    usage scales with the bucket's distinct text rather than the number of occurrences.
    """
    retained = Segments(np.zeros(0, _SEGMENT_DTYPE), np.zeros(0, np.uint8), depth)
    is_repeat = np.zeros(0, bool)
    for batch in split_batches(batches):
        is_known_repeat = pc.equal(pc.binary_length(batch["text"]), 0)
        yield unpack_column(batch.filter(is_known_repeat), "segments", _SEGMENT_DTYPE)
        has_first_occurrence = (
            segment_sums(~is_repeat, counts_to_offsets(retained.records["count"])) > 0
        )
        retained = retained.take(has_first_occurrence).extended(
            batch.filter(pc.invert(is_known_repeat))
        )
        is_repeat = retained.repeated()
        yield retained.runs(is_repeat)


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans and remove them from each text."""
    texts = Texts.of(batch["text"])
    text_starts = np.repeat(
        texts.bounds[:-1], pc.list_value_length(batch["starts"]).to_numpy()
    )
    starts = np.sort(text_starts + batch["starts"].flatten().to_numpy())
    ends = np.sort(text_starts + batch["ends"].flatten().to_numpy())
    # Sorting starts and ends independently covers the same bytes and eliminates nested spans.
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    is_removed = np.zeros(len(texts.data), bool)
    is_removed[concat_ranges(starts, ends - starts)] = True

    starts, ends, bounds = texts.runs(is_removed)
    text_starts = np.repeat(texts.bounds[:-1], np.diff(bounds))
    merged_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    kept_bounds = texts.bounds - counts_to_offsets(ends - starts)[bounds]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "removed": to_list_array(merged_spans, np.diff(bounds)),
            "kept": to_binary_array(texts.data[~is_removed], kept_bounds),
        }
    )
