from collections import Counter

import corpus_pipeline
from clickledger.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    table,
    text,
    with_conflicting_columns,
)
from tests.support import collect_dicts


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_text = text(30, 999)
    clean = {n: text(200, n) for n in range(120)}
    # Synthetic, deliberately corrupted texts.
    low_quality = {
        n: "$$$ ".join(generate_words(100, n)).upper() for n in range(200, 208)
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 300))
    duplicates = {
        400: clean[1],
        401: " ".join(replace_random_words(generate_words(200, 2), 2, seed=1)),
    }
    contaminated = {500: f"{text(100, 500)} {benchmark_text} {text(100, 501)}"}
    texts = clean | low_quality | edge_cases | duplicates | contaminated
    rows = [
        (n, body, None, "big" if n % 4 else None, None) for n, body in texts.items()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[0], (None, *rows[3][1:])],
        labels=[(n, int(n in clean), 0) for n in (*clean, *low_quality) if n % 2],
        benchmark=[(0, benchmark_text)],
    )

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        id_counts[name] = Counter(row["doc_id"] for row in collect_dicts(docs_df))

    assert id_counts["quality_rules"] == Counter([*clean, *duplicates, *contaminated])
    assert id_counts["near_duplicates"] == Counter([*clean, *contaminated])
    assert id_counts["decontamination"] == Counter([*clean])
    assert (
        55 <= sum(count for n, count in id_counts["mixing"].items() if n % 4 == 0) <= 60
    )
    assert id_counts["sharding"] == id_counts["mixing"] and id_counts[
        "mixing"
    ].total() == len(clean)
    assert docs_df.columns == [*columns, "shard", "slot"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
