import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clickledger.llm import queries
from clickledger.llm.mixing import (
    MixtureConfig,
    mix_documents,
    build_mixture_schedule,
    source_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

TOTALS = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}
DOCS_SCHEMA = "doc_id long, source string, text string"


def weights(spark, config):
    totals_df = table(spark, TOTALS.items(), "source string, tokens long")
    return collect_by_id(source_weights(totals_df, config), "source")


def entropy(probabilities):
    return -sum(p * math.log(p) for p in probabilities) / math.log(len(probabilities))


def test_exponent_achieves_target_entropy(spark):
    rows = weights(spark, MixtureConfig(target_entropy=0.8, max_epochs=1_000))
    raw_weights = {
        source: tokens ** rows["web"]["exponent"] for source, tokens in TOTALS.items()
    }
    for source, row in rows.items():
        assert row["weight"] == pytest.approx(
            raw_weights[source] / sum(raw_weights.values())
        )
    assert entropy([row["weight"] for row in rows.values()]) == pytest.approx(
        0.8, abs=1e-5
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = weights(spark, MixtureConfig(target_entropy=1, max_epochs=4))
    assert rows[None]["quota"] == 4_000


def test_preserves_source_proportions_when_target_entropy_is_already_met(spark):
    rows = weights(spark, MixtureConfig(target_entropy=0.1))
    assert {source: row["quota"] for source, row in rows.items()} == TOTALS


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError):
        weights(spark, MixtureConfig(budget=5_000_000, max_epochs=4))


def test_fills_quotas_epoch_by_epoch_in_permuted_blocks(spark, as_if_large):
    sources = [*["hot"] * 8, None, "b"]
    rows = [(n, sources[n % 10], "x" * (5 + n % 11)) for n in range(900)]
    docs_df = table(spark, rows, DOCS_SCHEMA)
    config = MixtureConfig(target_entropy=0.97, block_tokens=100)
    schedule_df = build_mixture_schedule(docs_df, config, F.length("text"))
    rows_by_source = defaultdict(list)
    total_tokens = sum(len(row[2]) for row in rows)
    for row in sorted(collect_dicts(schedule_df), key=lambda row: row["progress"]):
        rows_by_source[row["source"]].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(
                sum(row["n_tokens"] for row in source_rows)
                - source_rows[0]["weight"] * total_tokens
            )
            <= 8
        )
        counts_by_doc = Counter(row["doc_id"] for row in source_rows)
        counts = [
            counts_by_doc[doc_id]
            for doc_id, doc_source, _ in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
        blocks = [
            key
            for key, _ in groupby((row["epoch"], row["block"]) for row in source_rows)
        ]
        assert len(blocks) == len(set(blocks))
    first_epoch, second_epoch = (
        [row["doc_id"] for row in rows_by_source["b"] if row["epoch"] == n]
        for n in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and first_epoch != second_epoch
    rerun_df = build_mixture_schedule(docs_df.repartition(3), config, F.length("text"))
    assert collect_tuples(rerun_df, "doc_id", "progress") == collect_tuples(
        schedule_df, "doc_id", "progress"
    )
    assert collect_tuples(
        mix_documents(docs_df, config, F.length("text")), "doc_id"
    ) == collect_tuples(schedule_df, "doc_id")


def test_single_source_edge_case_documents_are_each_sampled_once(spark):
    rows = [(n, "only", body) for n, body in enumerate(EDGE_CASE_TEXTS)]
    dirty_rows = [rows[3], (None, "only", "no id"), (99, "wordless", "")]
    docs_df = with_conflicting_columns(table(spark, rows + dirty_rows, DOCS_SCHEMA))
    mixed_df = mix_documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert collect_tuples(mixed_df, "doc_id", "source", "text") == rows


def test_empty_input_returns_no_rows(spark):
    assert build_mixture_schedule(table(spark, [], DOCS_SCHEMA)).isEmpty()


def test_query_balances_sources_in_sample(spark, sample_dir, sample_texts):
    token_counts = Counter()
    for row in collect_dicts(queries.temperature_mixture(spark, sample_dir)):
        token_counts[row["source"]] += row["n_tokens"]
    total_words = sum(len(body.split()) for body in sample_texts.values())
    assert token_counts.total() == pytest.approx(total_words, rel=0.02)
    assert entropy(
        [n / token_counts.total() for n in token_counts.values()]
    ) == pytest.approx(0.999, abs=1e-3)
