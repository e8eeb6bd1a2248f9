import re
from collections import Counter

import numpy as np

from clickledger.llm import quality, queries
from clickledger.llm.forest import IsolationForest
from clickledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table,
    text,
    make_dirty_documents,
)
from tests.support import stored_rows, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(body):
    body, word_pattern = body or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, body)
    lines = [line for line in body.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", body)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def assert_statistics(result_df, texts):
    rows = collect_by_id(result_df)
    assert rows.keys() == texts.keys()
    for doc_id, body in texts.items():
        assert brute_force(body).items() <= rows[doc_id].items(), repr(body)[:80]
    return rows


def test_edge_case_statistics_are_exact_and_only_rules_apply_without_labels(spark):
    half_repeated = " ".join(
        [text(15, 1), "x1 x2 x3", text(15, 1), *map(str, range(27))]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "#*$%&|<> !",
        text(49, 1),
        text(50, 1),
        half_repeated,
    ]
    result_df = quality.assess_quality(
        documents(spark, texts).coalesce(1), table(spark, [], LABELS_SCHEMA)
    )
    rows = assert_statistics(result_df, dict(enumerate(texts)))
    assert [texts[doc_id] for doc_id in sorted(rows) if rows[doc_id]["kept"]] == texts[
        -2:
    ]


def test_query_statistics_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    rows = assert_statistics(queries.quality_verdicts(spark, sample_dir), sample_texts)
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rows = collect_by_id(
        quality.assess_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    confusion_matrix = Counter(
        (label["quality"], rows[label["doc_id"]]["kept"])
        for label in stored_rows(data_dir, "labels")
        if label["doc_id"] % 2 and not rows[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_calibration_minimizes_errors_and_keeps_documents_on_ties(spark):
    def calibrate(*rows):
        return quality.calibrate_threshold(
            table(spark, rows, "score double, is_bad boolean")
        )

    assert calibrate((0.25, False), (0.5, False), (0.75, True), (0.875, True)) == 0.625
    assert calibrate((0.25, False), (0.5, True), (0.5, False), (1.0, True)) == 0.75
    assert calibrate((0.9, False), (0.8, True)) == calibrate() == 1.0


def test_isolation_forest_scores_outliers_highest():
    features = np.vstack(
        [np.random.default_rng(1).normal(size=(300, 3)), [[9, 9, 0], [0, -9, 9]]]
    )
    scores = IsolationForest.grow(
        features, trees=100, rows_per_tree=128, seed=0
    ).scores(features)
    assert set(np.argsort(scores)[-2:]) == {300, 301}
    assert np.median(scores) < 0.5 < scores[-1]


def test_handles_duplicate_rows_and_invalid_labels(spark):
    docs_df = make_dirty_documents(spark, text(60, 1))
    labels_df = table(
        spark, [(1, 1), (1, 1), (2, None), (None, 0), (99, 0)], LABELS_SCHEMA
    )
    verdicts = collect_tuples(
        quality.assess_quality(docs_df, labels_df), "doc_id", "kept"
    )
    assert verdicts == [(None, True), (1, True), (1, True), (2, False), (2, True)]
    filtered_df = quality.drop_low_quality(docs_df, labels_df)
    assert (filtered_df.columns, sorted(collect_by_id(filtered_df))) == (
        docs_df.columns,
        [1, 2],
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(
        documents(spark, []), table(spark, [(1, 0)], LABELS_SCHEMA)
    ).isEmpty()
