"""Detect license notices by aligning word n-grams with templates using offset voting.

Each document n-gram that passes a prefix prefilter is hashed and joined to the positions of the
same n-gram in the templates.

N-grams from one occurrence share a *diagonal*: the document position minus the template position.
Inserted or deleted words shift the diagonal slightly, so nearby diagonals are merged into a band.
Each band's span is then verified by its word-level edit distance to the template.

Only A-Z are lowercased, and words are runs of ASCII letters, digits and non-ASCII characters. Null
text is treated as empty. Only ``doc_id`` and ``text`` are read. Rows with a null id are dropped,
duplicate ids keep the text that sorts last, and empty input produces an empty result.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.frames import (
    broadcast_if_small,
    constant,
    create_literal_df,
    materialize_and_cleanup,
    get_document_texts,
)
from clickledger.llm.notices import TEMPLATES, Template

# Java regex classes use one table lookup for listed characters, but test ranges one at a time.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# A template with fewer words than this yields a single, shorter n-gram.
NGRAM_SIZE = 3

# For edit distance, each template word is encoded as one character, starting at this code point.
_FIRST_SYMBOL = 0x100
_UNKNOWN_WORD_SYMBOL = "?"

_NGRAM_SCHEMA = (
    "gram array<string>, template int, label string, is_base boolean, spelling string,"
    " template_place int, symbols string"
)


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find all document spans that match a template with at least ``min_similarity``.

    Returns ``doc_id``, ``label``, ``is_base``, the word offsets ``start`` and ``end`` (exclusive),
    ``votes`` (the number of matching n-grams) and ``similarity`` (1 minus the edits per template
    word). Words not covered by a template n-gram count as edits.
    """
    return _verify_spans(_find_ngram_matches(docs, templates), min_similarity)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per document with ``n_words``, sorted ``labels`` and the best ``score``.

    The score is 0 if nothing matches. Base phrase matches are also summarized by ``base_labels``,
    their count ``n_base``, and their minimum and maximum start offsets, ``first_word`` and
    ``last_word``.
    """
    matches = materialize_and_cleanup(_find_ngram_matches(docs, templates))
    is_base = F.col("is_base")
    license_summary = (
        _verify_spans(matches, min_similarity)
        .groupBy("doc_id")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            F.collect_set(F.when(is_base, F.col("label"))).alias("base_labels"),
            F.collect_set("label").alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    sorted_labels = {
        name: F.sort_array(F.coalesce(name, F.array()))
        for name in ("base_labels", "labels")
    }
    word_counts = matches.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    return (
        word_counts.join(license_summary, "doc_id", "left")
        .fillna(0, ["n_base", "score"])
        .withColumns(sorted_labels)
    )


def _build_template_ngrams(templates: Sequence[Template]) -> list[dict]:
    ngrams = []
    for template_id, template in enumerate(templates):
        lowercase_text = template.text.translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        if not (words := re.findall(WORD_PATTERN, lowercase_text)):
            raise ValueError(f"a template for {template.label} has no words")
        word_to_symbol = {
            word: chr(_FIRST_SYMBOL + n) for n, word in enumerate(dict.fromkeys(words))
        }
        encoded_template, width = "".join(map(word_to_symbol.get, words)), min(
            NGRAM_SIZE, len(words)
        )
        ngrams += [
            {
                "gram": words[position : position + width],
                "template": template_id,
                "label": template.label,
                "is_base": template.is_base,
                "spelling": encoded_template,
                "template_place": position,
                "symbols": encoded_template[position : position + width],
            }
            for position in range(len(words) - width + 1)
        ]
    return ngrams


def _ngram_hash(words_col: str, position: Column, width: Column) -> Column:
    ngram_words = (
        F.when(width > n, F.lower(F.get(words_col, position + n)))
        for n in range(NGRAM_SIZE)
    )
    return F.xxhash64(width, *ngram_words)


def _prefilter_hash(words_col: str, position: Column, width: int) -> Column:
    """Hash ``width`` words cheaply, using the first word and only the byte lengths of the rest."""
    lengths = (F.octet_length(F.get(words_col, position + n)) for n in range(1, width))
    return F.xxhash64(F.lower(F.get(words_col, position)), *lengths)


def _find_ngram_matches(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return one row per n-gram match with a template, and at least one row per document.

    ``lower`` is much faster than ``translate``, but also changes letters outside A-Z, so it is only
    used for hashing. Only n-grams with matching hashes are translated and compared exactly.
    """
    ngram_records = _build_template_ngrams(templates)
    template_ngrams = create_literal_df(docs.sparkSession, ngram_records, _NGRAM_SCHEMA)
    template_ngrams = template_ngrams.withColumn(
        "hash", _ngram_hash("gram", F.lit(0), F.size("gram"))
    )
    widths = sorted({len(record["gram"]) for record in ngram_records})
    min_width = min(widths, default=1)
    prefilter_hashes = template_ngrams.select(
        _prefilter_hash("gram", F.lit(0), min_width).alias("opening"),
        F.lit(True).alias("opens_gram"),
    ).distinct()
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    last_position = F.greatest(F.size("words") - 1, F.lit(0))
    raw_ngram = F.array_join(F.slice("words", F.col("place") + 1, F.col("width")), " ")
    is_exact_match = F.array_join("gram", " ") == F.translate(
        raw_ngram, ascii_uppercase, ascii_lowercase
    )
    return (
        get_document_texts(docs)
        .select("doc_id", words.alias("words"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumn("opening", _prefilter_hash("words", F.col("place"), min_width))
        .join(broadcast_if_small(prefilter_hashes), "opening", "left")
        .filter(F.col("opens_gram") | (F.col("place") == 0))
        .withColumn("width", F.explode_outer(constant(widths, "array<int>")))
        .withColumn("hash", _ngram_hash("words", F.col("place"), F.col("width")))
        .join(
            broadcast_if_small(template_ngrams, F.length("spelling") / 4 + 10),
            "hash",
            "left",
        )
        .filter(F.col("template").isNotNull() | (F.col("place") == 0))
        .withColumn("template", F.when(is_exact_match, F.col("template")))
        .withColumn("n_words", F.size("words").cast("long"))
        .drop("words", "opening", "opens_gram", "hash", "gram")
    )


def _verify_spans(matches: DataFrame, min_similarity: float) -> DataFrame:
    group_cols = ("doc_id", "template", "label", "is_base", "spelling")
    template_length = F.length("spelling")
    max_edits = F.floor(template_length * (1 - min_similarity) + 1e-9)
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    in_same_band = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= max_edits
    )
    ngrams = F.col("grams")

    def encode_until_next_ngram(ngram: Column, index: Column) -> Column:
        segment_length = F.coalesce(
            F.get(ngrams, index + 1)["place"] - ngram["place"], ngram["width"]
        )
        return F.rpad(ngram["symbols"], segment_length, _UNKNOWN_WORD_SYMBOL)

    edit_distance = F.levenshtein(
        F.array_join(F.transform(ngrams, encode_until_next_ngram), ""), "spelling"
    )
    last_ngram = F.element_at(ngrams, -1)
    return (
        matches.filter(F.col("template").isNotNull())
        .groupBy(
            *group_cols, (F.col("place") - F.col("template_place")).alias("diagonal")
        )
        .agg(F.collect_list(F.struct("place", "width", "symbols")).alias("grams"))
        .withColumn("begins_band", F.when(in_same_band, 0).otherwise(1))
        .withColumn("band", F.sum("begins_band").over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(F.sort_array(F.flatten(F.collect_list("grams"))).alias("grams"))
        .filter(edit_distance <= max_edits)
        .select(
            "doc_id",
            "label",
            "is_base",
            ngrams[0]["place"].cast("long").alias("start"),
            (last_ngram["place"] + last_ngram["width"]).cast("long").alias("end"),
            F.size(ngrams).alias("votes"),
            (1 - edit_distance / template_length).alias("similarity"),
        )
    )
