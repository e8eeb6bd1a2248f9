"""Find the hashed tokens each document shares with others, and their rough document frequency.

Most shingles and seeds in a corpus occur only once and cannot contribute to a match. This module
finds the rest with two shuffles that carry hashes rather than text: postings are bucketed by token
and counted, then the postings of shared tokens are bucketed by document.

A very common token would skew its bucket. These hot keys are detected up front by sampling, and
their postings are salted by document id. Sampling cannot change which tokens are reported as
shared, because it only flags tokens that it observed in multiple documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    Texts,
    counts_to_offsets,
    coalesce_packed_batches,
    argsort_by_bucket,
    to_list_array,
    pack_buckets,
    split_batches,
    run_starts,
    splitmix64,
    segment_sums,
    unpack_column,
)
from clickledger.llm.frames import materialize_and_cleanup
from clickledger.session import release, shuffle_partitions

# Maps a batch of texts to a flat array of 64-bit tokens and the per-text offsets into that array.
Tokenizer = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

# Number of hash bits kept in a shared token. The higher bits store its rank, defined as
# floor(log2(document frequency)), so an ascending sort puts rare tokens first.
HASH_BITS = 57
HASH_MASK = np.uint64(2**HASH_BITS - 1)

POSTINGS_PER_BUCKET = 2**19
DOCUMENTS_PER_DRAW = 64
MIN_COMMON_DRAWS = 16
MAX_COMMON_TOKENS = 2**19

# Marks a posting as a token. Each document also has one unflagged posting with its token count.
_TOKEN_FLAG = np.uint64(2**HASH_BITS)
_PACKED_SCHEMA = "bucket int, doc_ids binary, postings binary"


@dataclass(frozen=True)
class CommonTokens:
    """Sorted ``tokens``, their estimated document frequencies, and a fast membership prefilter."""

    tokens: np.ndarray
    documents: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, documents: np.ndarray) -> "CommonTokens":
        order = np.argsort(tokens)
        occupied = np.zeros(2 * MAX_COMMON_TOKENS, bool)
        occupied[tokens.view(np.int64) & (len(occupied) - 1)] = True
        return cls(tokens[order], documents[order], occupied)

    def find(self, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of common tokens in ``postings`` and their document frequencies."""
        candidates = np.flatnonzero(
            self.occupied[postings.view(np.int64) & (len(self.occupied) - 1)]
        )
        positions = np.minimum(
            np.searchsorted(self.tokens, postings[candidates]), len(self.tokens) - 1
        )
        is_match = self.tokens[positions] == postings[candidates]
        return candidates[is_match], self.documents[positions[is_match]]


def find_shared_tokens(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (distinct) and the sorted ``shared`` tokens of each text.

    ``texts`` must have one row per ``doc_id`` and no null ``text``.
    """
    spark = texts.sparkSession
    common_tokens, n_postings = _sample_tokens(texts, tokenizer)
    n_buckets = max(2 * shuffle_partitions(spark), n_postings // POSTINGS_PER_BUCKET)
    common_bc = spark.sparkContext.broadcast(astuple(common_tokens))
    return (
        texts.mapInArrow(
            lambda rows: coalesce_packed_batches(
                _emit_postings(rows, tokenizer, common_bc, n_buckets)
            ),
            _PACKED_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: _filter_shared_postings(rows, common_bc, n_buckets // 2),
            _PACKED_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            _collect_document_tokens, "doc_id long, n_tokens long, shared array<long>"
        )
    )


def _sample_tokens(texts: DataFrame, tokenizer: Tokenizer) -> tuple[CommonTokens, int]:
    """Estimate the common tokens and the total posting count from a sample of documents."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens, _ = _distinct_tokens(tokenizer, batch)
            yield pa.record_batch({"token": tokens.view(np.int64)})

    sample = texts.filter(F.xxhash64("doc_id") % DOCUMENTS_PER_DRAW == 0)
    counts = materialize_and_cleanup(
        sample.mapInArrow(tokenize_batches, "token long").groupBy("token").count()
    )
    histogram = counts.groupBy(F.length(F.bin("count"))).agg(
        F.count("*"), F.sum("count")
    )
    min_count = MIN_COMMON_DRAWS
    total_tokens = 0
    total_postings = 0
    for bits, n_tokens, n_postings in sorted(histogram.collect(), reverse=True):
        total_tokens = total_tokens + n_tokens
        total_postings = total_postings + n_postings
        if total_tokens > MAX_COMMON_TOKENS:
            min_count = max(min_count, 2**bits)
    top = counts.filter(F.col("count") >= min_count).toArrow()
    release(counts)
    tokens = top["token"].to_numpy().view(np.uint64)
    sample_counts = top["count"].to_numpy()
    return (
        CommonTokens.of(tokens, sample_counts * DOCUMENTS_PER_DRAW),
        total_postings * DOCUMENTS_PER_DRAW,
    )


def _distinct_tokens(
    tokenizer: Tokenizer, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens deduplicated within each text, and the distinct count per text."""
    tokens, offsets = tokenizer(Texts.of(batch["text"]))
    tokens = tokens & HASH_MASK | _TOKEN_FLAG
    _sort_segments(tokens, offsets)
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return tokens[is_first[:-1]], segment_sums(is_first[:-1], offsets)


def _emit_postings(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    known: Broadcast,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens, counts = _distinct_tokens(tokenizer, batch)
        ids = batch["doc_id"].to_numpy()
        postings = np.concatenate([counts.view(np.uint64), tokens])
        doc_ids = np.concatenate([ids, np.repeat(ids, counts)])
        keys = postings << np.uint64(64 - HASH_BITS)
        to_salt = np.append(
            np.arange(len(ids)), CommonTokens(*known.value).find(postings)[0]
        )
        keys[to_salt] = splitmix64(postings[to_salt] + doc_ids[to_salt].view(np.uint64))
        order, bucket_ids = argsort_by_bucket(keys, n_buckets)
        yield pack_buckets(bucket_ids, doc_ids=doc_ids[order], postings=postings[order])


def _filter_shared_postings(
    rows: pa.Table, known: Broadcast, n_buckets: int
) -> pa.Table:
    doc_ids = unpack_column(rows, "doc_ids", np.int64)
    postings = unpack_column(rows, "postings", np.uint64)
    _, inverse, counts = np.unique(postings, return_inverse=True, return_counts=True)
    doc_freqs = counts[inverse]
    common_indices, estimates = CommonTokens(*known.value).find(postings)
    doc_freqs[common_indices] = estimates
    is_count = postings < _TOKEN_FLAG
    doc_freqs[is_count] = 1
    selected = np.flatnonzero(is_count | (doc_freqs > 1))
    order, bucket_ids = argsort_by_bucket(
        splitmix64(doc_ids[selected].view(np.uint64)), n_buckets
    )
    selected = selected[order]
    ranks = np.log2(doc_freqs[selected]).astype(np.uint64)
    ranked = ranks << np.uint64(HASH_BITS) | postings[selected] & HASH_MASK
    return pa.table(
        pack_buckets(bucket_ids, doc_ids=doc_ids[selected], postings=ranked)
    )


def _collect_document_tokens(rows: pa.Table) -> pa.Table:
    doc_ids = unpack_column(rows, "doc_ids", np.int64)
    order = np.argsort(doc_ids, kind="stable")
    doc_ids = doc_ids[order]
    postings = unpack_column(rows, "postings", np.int64)[order]
    starts = run_starts(doc_ids)
    counts = np.diff(starts, append=len(doc_ids))
    _sort_segments(postings, counts_to_offsets(counts))
    shared = to_list_array(np.delete(postings, starts), counts - 1)
    return pa.table(
        {"doc_id": doc_ids[starts], "n_tokens": postings[starts], "shared": shared}
    )


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
