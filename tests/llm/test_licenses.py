import re

import pytest

from clickledger.llm import queries
from clickledger.llm.licenses import find_notices, scan_licenses
from clickledger.llm.notices import NOTICES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    text,
    make_dirty_documents,
)
from tests.support import get_physical_plan, collect_tuples

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force(body):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (body or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": sorted({label for _, label in matches}),
    }


def test_base_phrases_match_brute_force(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC_BY",
        "cc cc by cc by-sa by cc",
        "all rights",
        "ALL—RIGHTS RESERVED, all\nrights;reserved all rights reserved",
        "general public licenses, a general, public License",
        "all rights are reserved",
        "cc by " * 500,
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    for doc_id, body in enumerate(texts):
        assert brute_force(body).items() <= rows[doc_id].items(), body
        assert set(rows[doc_id]["base_labels"]) <= set(rows[doc_id]["labels"])
        assert rows[doc_id]["score"] == bool(rows[doc_id]["n_base"])


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    characters = [*map(chr, range(0x180)), "\u2028", "漢", "😀"]
    texts = [
        f"{character}Cc{character}bY{character * 2}end" for character in characters
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    for doc_id, body in enumerate(texts):
        assert brute_force(body).items() <= rows[doc_id].items(), body


def test_tokenizes_once_without_regex_character_ranges(spark):
    plan = get_physical_plan(find_notices(documents(spark, ["cc by"]).repartition(2)))
    (separators,) = re.findall(r"regexp_extract_all\(.*?\[\^(.*?)\]", plan)
    assert "-" not in separators


def test_filters_positions_before_ngram_generation_without_translating_full_text(spark):
    plan = get_physical_plan(find_notices(documents(spark, ["cc by"]).repartition(2)))
    _, upstream_plan = re.split(r"Generate explode\(\[2,3\]\)", plan)
    assert "Filter (opens_gram" in upstream_plan
    assert "translate(" not in upstream_plan


def test_matching_is_case_insensitive_for_ascii_only(spark):
    templates = [
        Template("made-up", phrase) for phrase in ("Keep it", "École Libre", "ΟΔΟΣ A")
    ]
    matching_texts = ["KEEP IT", "x ÉCOLE LIBRE", "ΟΔΟΣ a"]
    non_matching_texts = ["\N{KELVIN SIGN}eep it", "keep İt", "x école libre", "οδος a"]
    matches_df = find_notices(
        documents(spark, matching_texts + non_matching_texts), templates
    )
    assert collect_tuples(matches_df, "doc_id", "start", "votes") == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 0, 1),
    ]


def test_templates_with_shared_prefix_get_one_vote_each_regardless_of_length(spark):
    phrases = ["free", "free use", "free use only", "free art only", "É x", "é x"]
    templates = [Template(phrase, phrase) for phrase in phrases]
    matches_df = find_notices(
        documents(spark, ["a Free use only, é x FREE", None, ""]), templates
    )
    assert collect_tuples(matches_df, "start", "label", "votes") == [
        (1, "free", 1),
        (1, "free use", 1),
        (1, "free use only", 1),
        (4, "é x", 1),
        (6, "free", 1),
    ]


def test_counts_words_without_templates(spark):
    result_df = scan_licenses(documents(spark, [None, "", "...", "cc by"]), [])
    assert collect_tuples(result_df, "n_words", "labels") == [
        (0, []),
        (0, []),
        (0, []),
        (2, []),
    ]


def test_merges_nearby_alignment_diagonals_and_verifies_span(spark):
    words = [f"w{number}" for number in range(20)]
    variants = [
        words,
        [*words[:10], "inserted", "twice", *words[10:]],
        words[:7] + words[8:14] + words[15:],
        [*words[:10], "changed", *words[11:]],
        words[10:] + words[:10],
        [*words[:10], *["far"] * 9, *words[10:]],
        words * 2,
    ]
    docs_df = documents(
        spark, [" ".join(["x", "y", *variant, "z"]) for variant in variants]
    )
    matches_df = find_notices(docs_df, [Template("made-up", " ".join(words))])
    assert collect_tuples(matches_df, "doc_id", "start", "end", "similarity") == [
        (0, 2, 22, 1.0),
        (1, 2, 24, 0.9),
        (2, 2, 20, 0.9),
        (3, 2, 22, 0.95),
        (6, 2, 22, 1.0),
        (6, 22, 42, 1.0),
    ]


def test_finds_each_standard_notice_with_inserted_word(spark):
    tokenized_notices = (notice.text.split(" ") for notice in NOTICES)
    texts = [
        " ".join([text(30, 1), *words[:6], "indeed", *words[6:]])
        for words in tokenized_notices
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts), NOTICES))
    assert [rows[n]["labels"] for n in range(len(texts))] == [
        [n.label] for n in NOTICES
    ]
    assert all(0.9 <= row["score"] < 1 for row in rows.values())


def test_counts_duplicate_rows_once_and_handles_empty_input(spark):
    result_df = scan_licenses(make_dirty_documents(spark, "CC BY-NC 4.0"))
    labels = ["cc-by", "cc-by-nc"]
    assert collect_tuples(result_df, "doc_id", "n_base", "labels") == [
        (1, 1, labels),
        (2, 1, labels),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        find_notices(documents(spark, []), [Template("nothing", "...")])


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    rows = collect_by_id(queries.license_labels(spark, sample_dir))
    for doc_id, expected in zip(sample_texts, map(brute_force, sample_texts.values())):
        expected["base_labels"] = ",".join(expected["base_labels"])
        assert expected.items() <= rows[doc_id].items()
    assert {"mit", "apache-2.0"} <= {row["labels"] for row in rows.values()}
