"""Finding personal data by weak supervision.

Patterns propose spans and the labelers vote on each. Expectation-maximization estimates from the
votes of the whole corpus how reliable each labeler is, which gives every span a soft label. A
classifier is trained on those, with further traits of the span, and has the last word. Valid
e-mail addresses, IP addresses, card numbers and international phone numbers are the *base* spans
and stay whatever it says. Other spans that overlap one of them are dropped.

Places are code points from 0, with an exclusive end. A null text is empty. Only ``doc_id`` and
``text`` are read. Rows without an id are left out, of rows that share one the greatest text counts,
and an empty table gives an empty result. All work on rows is done by built-in expressions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm import labelers, supervision
from clickledger.llm.frames import materialize_and_cleanup, get_document_texts
from clickledger.llm.labelers import ENTITY_TYPES, EntityType

CONTEXT_CHARACTERS = 32

# The pattern for cards matches every number. Only those of about the right length are candidates.
_CARD_LENGTH_PATTERN = "^[0-9](?:[ -]?[0-9]){11,18}$"


@dataclass(frozen=True)
class SpanModel:
    """What was learned: each labeler's ``reliability``, and the classifier's ``weights``."""

    reliability: dict[str, float]
    weights: dict[str, float]

    @classmethod
    def fit(cls, candidates: DataFrame) -> "SpanModel":
        """Learn from all ``candidate_spans``. Four votes and four traits make 1,296 patterns."""
        voters = list(labelers.labeler_votes())
        names = [*labelers.labeler_votes(), *labelers.span_features()]
        patterns = sorted(candidates.groupBy(*names).count().collect())
        table = np.array(patterns, float).reshape(-1, len(names) + 1)
        votes = table[:, : len(voters)]
        features = table[:, :-1]
        counts = table[:, -1]
        reliability = supervision.estimate_reliabilities(votes, counts)
        targets = supervision.posterior(votes, reliability)
        weights = supervision.fit_classifier(features, targets, counts)
        return cls(
            dict(zip(voters, reliability.tolist())), dict(zip(names, weights.tolist()))
        )

    def probability(self) -> Column:
        """How likely a candidate is personal data."""
        logit = sum(F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-logit))


def find_personal_data(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``doc_id`` and the ``spans`` of each document, ordered by start and then as in ``KINDS``.

    A span has a ``kind``, ``start``, ``end``, ``is_base`` and the classifier's ``probability``,
    which is at least ``threshold`` unless it is a base span.
    """
    texts = get_document_texts(docs)
    candidates = materialize_and_cleanup(find_candidate_spans(texts))
    judged = candidates.withColumn(
        "probability", SpanModel.fit(candidates).probability()
    )
    is_likely = F.col("probability") >= threshold
    accepted = _drop_spans_overlapping_base(judged.filter(F.col("is_base") | is_likely))
    fields = F.struct("start", "kind", "end", "is_base", "probability")
    ordered = F.sort_array(F.collect_list(fields))
    names = F.array(*(F.lit(kind.name) for kind in ENTITY_TYPES))
    named = F.transform(
        ordered, lambda span: span.withField("kind", names[span["kind"]])
    )
    found = accepted.groupBy("doc_id").agg(named.alias("spans"))
    spans = F.coalesce("spans", F.array()).alias("spans")
    return texts.join(found, "doc_id", "left").select("doc_id", spans)


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Each kind's leftmost matches that do not overlap, with their votes and traits.

    The texts between the matches give both the context and, by their lengths, the places.
    """
    needs = {kind.needs for kind in ENTITY_TYPES if kind.needs}
    flags = {pattern: f"needs_{number}" for number, pattern in enumerate(sorted(needs))}
    searches = (
        F.when(
            F.col(flags[kind.needs]) if kind.needs else F.lit(True),
            _extract_matches(kind),
        )
        for kind in ENTITY_TYPES
    )
    gaps = labelers.dispatch_by_entity_type(lambda kind: F.split("text", kind.pattern))
    gap, next_gap = (F.col("gaps")[F.col("number") + shift] for shift in (0, 1))
    matches = (
        texts.withColumns(
            {flag: F.col("text").rlike(pattern) for pattern, flag in flags.items()}
        )
        .select(
            "doc_id", "text", F.posexplode(F.array(*searches)).alias("kind", "values")
        )
        .filter(F.size("values") > 0)
        .select("doc_id", "kind", "values", gaps.alias("gaps"))
        .select(
            "doc_id", "kind", "gaps", F.posexplode("values").alias("number", "value")
        )
        .withColumn("before", F.right(gap, F.lit(CONTEXT_CHARACTERS)))
        .withColumn("after", F.left(next_gap, F.lit(CONTEXT_CHARACTERS)))
        .withColumn("advance", F.length(gap) + F.length("value"))
        .drop("gaps")
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    is_card = F.col("kind") == [kind.name for kind in ENTITY_TYPES].index("card")
    is_base = labelers.dispatch_by_entity_type(
        lambda kind: F.lit(kind.is_base)
    ) & F.col("is_valid")
    return (
        matches.withColumn("end", end)
        .filter(~is_card | F.col("value").rlike(_CARD_LENGTH_PATTERN))
        .withColumn("is_valid", labelers.is_valid())
        .select(
            "doc_id",
            "kind",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            is_base.alias("is_base"),
            *(vote.alias(name) for name, vote in labelers.labeler_votes().items()),
            *(
                trait.cast("int").alias(name)
                for name, trait in labelers.span_features().items()
            ),
        )
    )


def _extract_matches(kind: EntityType) -> Column:
    return F.regexp_extract_all("text", F.lit(kind.pattern), 0)


def _drop_spans_overlapping_base(spans: DataFrame) -> DataFrame:
    """The base spans, and the others that overlap none of them."""
    is_base = F.col("is_base")
    document = Window.partitionBy("doc_id")
    covered_to = F.max(F.when(is_base, F.col("end"))).over(document.orderBy("start"))
    next_base = F.min(F.when(is_base, F.col("start"))).over(
        document.orderBy(F.desc("start"))
    )
    overlaps = (covered_to > F.col("start")) | (next_base < F.col("end"))
    return spans.withColumn("overlaps", overlaps).filter(
        "is_base OR overlaps IS NOT TRUE"
    )
