import hashlib
import random
import re

import numpy as np
import pytest

from clickledger.llm import queries, supervision
from clickledger.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    text,
    make_dirty_documents,
)


def digits_of(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = digits_of(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(digits_of(value)) <= 15,
    ),
}


def base_spans(body):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        if re.search("[@0-9]", body or "")
        for match in re.finditer(pattern, body)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_of(row, base):
    return [
        (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["is_base"] == base
    ]


def test_base_spans_match_brute_force_on_random_fragments(spark):
    # All addresses and numbers are synthetic test data.
    fragments = [
        "a@b.example",
        "4111 1111 1111 1111",
        "192.0.2.1",
        "+1 (202) 555-0143",
        "0255",
    ]
    fragments += [*"@.+- _\n😀é0(", "256", "x", "000000000000", "1.2"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ]
    rows = collect_by_id(find_personal_data(documents(spark, texts)))
    for doc_id, body in enumerate(texts):
        assert spans_of(rows[doc_id], base=True) == base_spans(body), body


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    texts.append("12, " * 20_000 + "192.0.2.1")
    rows = collect_by_id(find_personal_data(documents(spark, texts)))
    detected_spans = [spans_of(rows[doc_id], base=True) for doc_id in range(len(texts))]
    assert detected_spans == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        [("ip", 80_000, 80_009)],
    ]


def test_classifier_adds_only_spans_supported_by_labeling_functions(spark):
    # All names, numbers and credentials are synthetic test data.
    pii_cases = [
        ("local_phone", "call me on ", "(202) 555-0143"),
        ("national_id", "SSN: ", "123-45-6789"),
        ("iban", "account ", "DE89 3704 0044 0532 0130 00"),
        ("secret", 'token = "', "0a1b2c3d4e5f6a7b8c9d0a1b2c3d"),
        ("spelled_email", "write to ", "someone [at] mail [dot] example"),
        ("name", "said Dr. ", "Anna Madeup"),
        ("name", "then ", "Pierre Inventé"),
    ]
    non_pii_texts = [
        "commit 0a1b2c3d4e5f6a7b8c9d0a1b2c3d",
        "order 1234567890123456",
        "the Apache License",
        "part 000-12-3456",
        "serial 9202-555-01430",
    ]
    texts = [
        f"{text(9, 1)} {prefix}{value} {text(9, 2)}" for _, prefix, value in pii_cases
    ] + non_pii_texts
    texts.append("phone +1 (202) 555-0143")
    rows = collect_by_id(find_personal_data(documents(spark, texts * 20)))
    classifier_spans = [
        [
            (kind, body[start:end])
            for kind, start, end in spans_of(rows[doc_id], base=False)
        ]
        for doc_id, body in enumerate(texts)
    ]
    assert classifier_spans == [[(kind, value)] for kind, _, value in pii_cases] + [
        []
    ] * (len(non_pii_texts) + 1)


def test_recovers_reliabilities_and_classifier_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.97, 0.8, 0.62, 0.58])
    true_labels = rng.choice([-1, 1], 40_000)
    votes = (
        np.where(rng.random((len(true_labels), 4)) < true_reliabilities, 1, -1)
        * true_labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes[::2], axis=0, return_counts=True)
    estimated_reliabilities = supervision.estimate_reliabilities(patterns, counts)
    assert estimated_reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    targets = supervision.posterior(patterns, estimated_reliabilities)
    weights = supervision.fit_classifier(patterns, targets, counts)
    classifier_correct, majority_correct = (
        np.sign(votes[1::2] @ w + 1e-9) == true_labels[1::2] for w in (weights, [1] * 4)
    )
    assert classifier_correct.mean() > majority_correct.mean() + 0.05


def test_counts_duplicate_rows_once_and_handles_empty_input(spark):
    rows = collect_by_id(
        find_personal_data(make_dirty_documents(spark, "at 192.0.2.1"))
    )
    detected_spans = {doc_id: spans_of(row, base=True) for doc_id, row in rows.items()}
    assert detected_spans == {1: [("ip", 3, 12)], 2: [("ip", 3, 12)]}
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample(
    spark, sample_dir, sample_texts, assert_native
):
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert_native(result_df)
    rows = collect_by_id(result_df)
    for doc_id, body in sample_texts.items():
        spans, row = base_spans(body), rows[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in BASE_DETECTORS
        )
        assert re.search("[@0-9]", body) or not row["spans"]
