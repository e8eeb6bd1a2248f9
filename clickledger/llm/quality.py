"""Filter documents by quality using rule statistics and an isolation forest.

Two fixed rules reject texts that are too short or too repetitive. An isolation forest scores the
remaining documents for anomalies, and the rejection threshold is calibrated to minimize
misclassifications on labelled documents.

Words are delimited by ASCII whitespace. Null text has no words and fails the length rule. Only
``doc_id`` and ``text`` are read, and each row is evaluated on its own text, even if its ID is null
or duplicated. Empty input produces empty output. Labels with a null ID or quality are ignored, and
a document is considered bad if any of its labels is bad. With no bad labels, the forest rejects
nothing.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    ODD_MULTIPLIER,
    Texts,
    split_batches,
    splitmix64,
    segment_sums,
)
from clickledger.llm.forest import IsolationForest
from clickledger.llm.frames import (
    deduplicate_by_key,
    materialize_and_cleanup,
    text_or_empty,
    exclude_documents,
)
from clickledger.session import release

SYMBOLS = b"#*$%&|<>"
SHORT_WORD_BYTES = 3

# Round scores to this many decimal places to bound the size of the calibration histogram.
SCORE_DIGITS = 4

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_short_words",
    "n_unlettered_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and hyperparameters for the isolation forest.

    The forest is trained on at most ``training_rows`` labelled documents, sampled by ID hash.
    Trees are kept small so that clusters of similar bad documents do not mask each other. The
    score threshold is calibrated on all labelled documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    rows_per_tree: int = 32
    training_rows: int = 16_384
    seed: int = 0


def assess_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``anomaly_score`` and ``kept`` per row.

    ``labels`` assigns a ``quality`` of 1 (good) or 0 (bad) to a subset of the documents.
    """
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    doc_stats = materialize_and_cleanup(
        rule_statistics(docs).withColumn("base_failed", too_short | too_repetitive)
    )
    doc_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("quality") == 0).alias("is_bad"))
    )
    labelled = materialize_and_cleanup(
        doc_stats.filter("NOT base_failed").join(doc_labels, "doc_id")
    )
    score = anomaly_score(_fit_forest(labelled, rules))
    threshold = calibrate_threshold(labelled.select(score.alias("score"), "is_bad"))
    release(labelled)
    return doc_stats.withColumn("anomaly_score", score).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality checks, preserving all columns.

    Rows with a null ID are dropped. For duplicate IDs, the row with the maximum text is evaluated.
    """
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs,
        materialize_and_cleanup(
            assess_quality(docs, labels, rules).filter("NOT kept").select("doc_id")
        ),
    )


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` columns for each row.

    ``word_chars`` counts code points in words and ``n_symbols`` counts occurrences of ``SYMBOLS``.
    Only lines containing a word are counted; ``n_dup_lines`` counts those equal to an earlier line.
    ``n_repeat_words`` counts words in any trigram that occurs more than once in the text. Letters
    are A-Z, a-z and all non-ASCII characters. Lines and trigrams are compared by 64-bit hash.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        lambda batches: map(_compute_batch_statistics, split_batches(batches)), schema
    )


def features() -> list[Column]:
    """Return the statistics as ratios, so that length alone does not make a document anomalous.

    Ratios are rounded to one decimal place; otherwise a single stray symbol would be isolated as
    quickly as a page of them. Repetition is excluded because it has its own rule, and below that
    rule's threshold it is unusual but harmless.
    """
    ratios = (
        ("n_words", "word_chars"),
        ("n_symbols", "n_words"),
        ("n_letters", "word_chars"),
        ("n_capitals", "n_letters"),
        ("n_short_words", "n_words"),
        ("n_unlettered_words", "n_words"),
    )
    return [
        F.round(F.col(numerator) / F.greatest(denominator, F.lit(1)), 1)
        for numerator, denominator in ratios
    ]


def anomaly_score(forest: IsolationForest) -> Column:
    """Return a column that scores each row's rule statistics with the isolation forest."""

    def score_batch(*columns: pa.Array) -> pa.Array:
        feature_matrix = np.column_stack([column.to_numpy() for column in columns])
        return pa.array(forest.scores(feature_matrix).round(SCORE_DIGITS))

    return F.arrow_udf(score_batch, "double")(*features())


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the ``score`` threshold that minimizes misclassifications against ``is_bad``.

    Rows above the threshold are rejected. Ties are broken in favour of keeping the most rows, and
    the threshold is set midway between two adjacent scores.
    """
    gain = F.sum(F.when(F.col("is_bad"), 1).otherwise(-1))
    histogram = sorted(scored.groupBy("score").agg(gain).collect(), reverse=True)
    cumulative_gains = list(accumulate((gain for _, gain in histogram), initial=0))
    cutoff_index = cumulative_gains.index(max(cumulative_gains))
    if not cutoff_index:
        return 1.0
    scores = [score for score, _ in histogram]
    scores.append(scores[-1] - 10**-SCORE_DIGITS)
    return (scores[cutoff_index - 1] + scores[cutoff_index]) / 2


def _fit_forest(labelled: DataFrame, rules: QualityRules) -> IsolationForest:
    sample_key = F.pmod(
        F.xxhash64("doc_id", F.lit(rules.seed)), F.lit(labelled.count() + 1)
    )
    sampled = labelled.filter(sample_key < rules.training_rows).select(
        sample_key.alias("ticket"), F.array(*features()).alias("features")
    )
    rows = sampled.orderBy("ticket", "features").limit(rules.training_rows).collect()
    feature_matrix = np.array([row.features for row in rows]).reshape(
        -1, len(features())
    )
    return IsolationForest.grow(
        feature_matrix, rules.trees, rules.rows_per_tree, rules.seed
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    in_word = texts.in_word()
    is_capital = texts.between("A", "Z")
    is_char_start = texts.data & 0xC0 != 0x80
    is_letter = is_capital | texts.between("a", "z") | (texts.data >= 0xC0)
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    starts, ends, word_bounds = texts.runs(in_word)
    has_letter = np.logical_or.reduceat(is_letter, starts)
    line_bounds, is_duplicate = _duplicate_lines(texts, in_word)
    statistics = {
        "n_words": np.diff(word_bounds),
        "word_chars": segment_sums(in_word & is_char_start, texts.bounds),
        "n_symbols": segment_sums(is_symbol, texts.bounds),
        "n_dup_lines": segment_sums(is_duplicate, line_bounds),
        "n_repeat_words": segment_sums(
            _repeated_words(texts.hashes(starts, ends), word_bounds), word_bounds
        ),
        "n_lines": np.diff(line_bounds),
        "n_letters": segment_sums(is_letter, texts.bounds),
        "n_capitals": segment_sums(is_capital, texts.bounds),
        "n_short_words": segment_sums(
            has_letter & (ends - starts <= SHORT_WORD_BYTES), word_bounds
        ),
        "n_unlettered_words": segment_sums(~has_letter, word_bounds),
    }
    return pa.record_batch({"doc_id": batch["doc_id"], **statistics})


def _duplicate_lines(
    texts: Texts, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets into the non-blank lines, and a mask of the duplicate lines."""
    starts, ends, _ = texts.runs(texts.data != ord("\n"))
    has_word = np.logical_or.reduceat(in_word, starts)
    starts, ends = starts[has_word], ends[has_word]
    bounds = np.searchsorted(starts, texts.bounds)
    _, first_indices = np.unique(
        texts.hashes(starts, ends) + _text_salts(bounds), return_index=True
    )
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[first_indices] = False
    return bounds, is_duplicate


def _repeated_words(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    salts = _text_salts(bounds)
    trigram_starts = np.flatnonzero(salts[:-2] == salts[2:])
    trigram_hashes = salts[trigram_starts]
    for offset in range(3):
        trigram_hashes = (
            trigram_hashes * ODD_MULTIPLIER + word_hashes[trigram_starts + offset]
        )
    _, inverse, counts = np.unique(
        trigram_hashes, return_inverse=True, return_counts=True
    )
    is_repeat = np.zeros(len(word_hashes), bool)
    is_repeat[np.add.outer(trigram_starts[counts[inverse] > 1], np.arange(3))] = True
    return is_repeat


def _text_salts(bounds: np.ndarray) -> np.ndarray:
    """Return a hash salt for each element, unique to the text it belongs to."""
    return np.repeat(
        splitmix64(np.arange(1, len(bounds), dtype=np.uint64)), np.diff(bounds)
    )
