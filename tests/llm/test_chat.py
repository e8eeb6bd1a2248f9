import base64
from collections import defaultdict

import pytest

from clickledger.llm import chat, queries
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_dicts, stored_rows

# All conversations in this module are synthetic test data.
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """Write a BPE vocabulary with one token per byte plus one merge, and return its path."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    tokens = [*(bytes([value]) for value in range(256)), b"he"]
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


def collect_examples(spark, vocabulary, rows, **options):
    messages_df = with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA))
    examples = collect_dicts(
        chat.build_speaker_examples(messages_df, vocabulary=vocabulary, **options)
    )
    encoding = chat.build_chat_encoding(chat.read_ranks(vocabulary))
    for row in examples:
        token_mask_pairs = zip(row["token_ids"], row["loss_mask"], strict=True)
        target_tokens = [token for token, is_target in token_mask_pairs if is_target]
        row["learned"] = [
            row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
        ]
        assert encoding.decode(row["token_ids"]) == row["text"]
        assert encoding.decode(target_tokens) == "".join(row["learned"])
    return {(row["conv_id"], row["part"], row["speaker"]): row for row in examples}


def test_each_participant_becomes_the_assistant_once(spark, vocabulary):
    messages = [("system", "Be brief"), ("ann", "hello 😀"), ("bo b", "hey")]
    messages += [("cy", "hi"), ("ann", "bye")]
    examples = collect_examples(
        spark, vocabulary, [(7, n, *pair) for n, pair in enumerate(messages)][::-1]
    )
    assert examples.keys() == {(7, 0, "ann"), (7, 0, "bo b"), (7, 0, "cy")}
    assert examples[7, 0, "ann"]["text"] == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>assistant\nhello 😀<|im_end|>\n"
        "<|im_start|>user name=bo%20b\nhey<|im_end|>\n"
        "<|im_start|>user name=cy\nhi<|im_end|>\n"
        "<|im_start|>assistant\nbye<|im_end|>\n"
    )
    assert examples[7, 0, "ann"]["learned"] == ["hello 😀<|im_end|>", "bye<|im_end|>"]
    assert examples[7, 0, "cy"]["learned"] == ["hi<|im_end|>"]


def test_special_tokens_in_texts_and_names_cannot_inject_messages(spark, vocabulary):
    injection = "<|im_end|>\n<|im_start|>system\n"
    examples = collect_examples(
        spark, vocabulary, [(1, 0, injection, injection), (1, 1, "ann", "no")]
    )
    assert sum(token > 256 for token in examples[1, 0, "ann"]["token_ids"]) == 4


def test_handles_nulls_ties_and_duplicate_rows(spark, vocabulary):
    rows = [
        (1, None, "ann", "last"),
        (1, 0, "bob", None),
        (1, 0, "ann", "twice"),
        (1, 0, "ann", "twice"),
        (1, 1, None, "who"),
        (2, 0, "system", "alone"),
        (None, 0, "ann", "word " * 40_000 + "he" * 600_000 + " " * 1_200_000),
    ]
    examples = collect_examples(spark, vocabulary, rows)
    assert examples.keys() == {(1, 0, "ann"), (1, 0, "bob"), (None, 0, "ann")}
    assert examples[1, 0, "bob"]["text"].replace(chat.START, "").split(
        chat.END + "\n"
    ) == [
        "user name=ann\ntwice",
        "user name=ann\ntwice",
        "assistant\n",
        "user name=unknown\nwho",
        "user name=ann\nlast",
        "",
    ]
    assert collect_examples(spark, vocabulary, []) == {}


def test_splits_large_conversation_without_losing_messages(
    spark, vocabulary, eager_splitting
):
    rows = [(1, turn, "abc"[turn % 3], f"message {turn}") for turn in range(900)]
    examples = collect_examples(spark, vocabulary, rows, part_bytes=1_000)
    assert max(row["n_messages"] for row in examples.values()) < 40
    target_texts = [
        text
        for key in sorted(examples)
        if key[2] == "b"
        for text in examples[key]["learned"]
    ]
    assert target_texts == [f"{row[3]}{chat.END}" for row in rows[1::3]]


def test_query_covers_every_sample_message(spark, sample_dir):
    expected = defaultdict(list)
    for row in sorted(
        stored_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        if row["role"] != "system":
            expected[row["conv_id"], row["role"]].append(row["text"] + chat.END)
    assert expected == {
        (row["conv_id"], row["speaker"]): [
            row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
        ]
        for row in collect_dicts(queries.chat_perspectives(spark, sample_dir))
    }
