"""Render each conversation once per participant, with that participant as the assistant.

The other speakers become named users and system messages are unchanged. Messages are formatted
as ChatML, and the loss covers the assistant's message text and the end marker that follows it::

    <|im_start|>user name=alice
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

Very long conversations are split into parts at message boundaries, so no task has to hold one in
full. A part is rendered only for its own speakers; anyone else would have an empty loss mask.

Messages are ordered by ``turn`` (nulls last), with ties broken by speaker and text hash. Duplicate
rows are all rendered. Null text is treated as empty, and a null speaker becomes a user named
``unknown`` who is never the assistant. Rows with a null ``conv_id`` form one conversation. Other
columns are ignored, and an input with no participants produces an empty result.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.llm.arrays import PORTION_BYTES
from clickledger.llm.frames import text_or_empty
from clickledger.operators.ordered import row_number, with_window_aggregates, sum_before

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
START, END = "<|im_start|>", "<|im_end|>"

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of a run, so very long runs are encoded in chunks.
_LONG_RUN = re.compile(r"\S{2048}|\s{2048}")

_EXAMPLE_SCHEMA = (
    "conv_id long, part long, speaker string, n_messages int, text string,"
    " loss_spans array<struct<start int, end int>>, token_ids array<int>, loss_mask array<boolean>"
)


def build_speaker_examples(
    messages: DataFrame,
    speaker: str = "role",
    vocabulary: str | None = None,
    part_bytes: int = 2**20,
) -> DataFrame:
    """Build one training example per conversation, ``part`` and ``speaker``.

    Returns the rendered ``text`` with its ``loss_spans`` in code points, and its ``token_ids`` with
    their ``loss_mask``. Special tokens inside a message are encoded as plain text. A part contains
    the messages that start in the same ``part_bytes`` range of the conversation. ``vocabulary`` is
    the path to a BPE ranks file and defaults to ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``.
    """
    path = vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ranks = messages.sparkSession.sparkContext.broadcast(read_ranks(path))
    normalized = messages.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.col(speaker).alias("speaker"),
        text_or_empty(),
    )
    message_bytes = F.octet_length(
        F.concat_ws("", F.lit(START + END), "speaker", "text")
    )
    # Use a hash of the text as the final tiebreaker, as sort keys are sampled and must stay small.
    order = [F.isnull("turn"), "turn", "speaker", F.xxhash64("text")]
    numbered = with_window_aggregates(
        normalized,
        ["conv_id"],
        order,
        place=row_number(),
        before=sum_before(message_bytes),
    )
    sorted_messages = F.sort_array(F.collect_list(F.struct("place", "speaker", "text")))
    part = F.expr(f"coalesce(before, 0) div {int(part_bytes)}").alias("part")
    parts = numbered.groupBy("conv_id", part).agg(sorted_messages.alias("messages"))
    schema = StructType.fromDDL(_EXAMPLE_SCHEMA)
    return parts.mapInArrow(
        partial(_render_parts, ranks, to_arrow_schema(schema)), schema
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read BPE ranks from a vocabulary file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_chat_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build an encoding that appends the two ChatML special tokens to the vocabulary."""
    next_id = max(ranks.values()) + 1
    special_tokens = {START: next_id, END: next_id + 1}
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _render_parts(
    ranks: Broadcast, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding, examples, buffered_chars = None, [], 0
    for batch in batches:
        encoding = encoding or build_chat_encoding(ranks.value)
        for conv_id, part, messages in zip(*batch.columns):
            for example in _build_part_examples(messages.as_py(), encoding):
                examples.append(
                    {"conv_id": conv_id.as_py(), "part": part.as_py(), **example}
                )
                if (
                    buffered_chars := buffered_chars + len(example["text"])
                ) >= PORTION_BYTES:
                    yield pa.RecordBatch.from_pylist(examples, schema)
                    examples, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(examples, schema)


def _build_part_examples(
    messages: list[dict], encoding: tiktoken.Encoding
) -> Iterator[dict]:
    """Yield one example per participant in a part, tokenizing each message only once."""
    encode = partial(encoding.encode_to_numpy, disallowed_special=())
    bodies = [
        np.concatenate([*map(encode, _split_long_runs(m["text"]))]) for m in messages
    ]
    suffix_tokens = encode(f"{END}\n", allowed_special="all")
    speakers = {message["speaker"] for message in messages}
    for assistant in sorted(speakers - {SYSTEM, None}):
        headers = {speaker: _format_header(speaker, assistant) for speaker in speakers}
        header_tokens = {
            s: encode(header, allowed_special="all") for s, header in headers.items()
        }
        text, spans, tokens, loss_flags, offset = [], [], [], [], 0
        for message, body in zip(messages, bodies):
            header, is_assistant = (
                headers[message["speaker"]],
                message["speaker"] == assistant,
            )
            text.append(f"{header}{message['text']}{END}\n")
            if is_assistant:
                spans.append(
                    {"start": offset + len(header), "end": offset + len(text[-1]) - 1}
                )
            offset += len(text[-1])
            tokens += [
                header_tokens[message["speaker"]],
                body,
                suffix_tokens[:1],
                suffix_tokens[1:],
            ]
            loss_flags += [False, is_assistant, is_assistant, False]
        yield {
            "speaker": assistant,
            "n_messages": len(messages),
            "text": "".join(text),
            "loss_spans": spans,
            "token_ids": np.concatenate(tokens).astype(np.int32),
            "loss_mask": np.repeat(loss_flags, [len(segment) for segment in tokens]),
        }


def _split_long_runs(text: str) -> list[str]:
    split_points = [0, *(run.end() for run in _LONG_RUN.finditer(text)), len(text)]
    return [text[start:end] for start, end in pairwise(split_points)]


def _format_header(speaker: str | None, assistant: str) -> str:
    if speaker in (assistant, SYSTEM):
        return f"{START}{SYSTEM if speaker == SYSTEM else 'assistant'}\n"
    return (
        f"{START}user name={quote(UNKNOWN_SPEAKER if speaker is None else speaker)}\n"
    )
