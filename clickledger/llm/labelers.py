"""PII entity types and the weak labeling functions that vote on each candidate span.

A labeling function receives the span as ``value``, with a short context ``before`` and ``after``
it. It votes 1 for PII, -1 for non-PII, or 0 to abstain. The patterns use possessive quantifiers and
only match from the start of a character run, so they take linear time and avoid stack overflows on
texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice Ana Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Claire"
    " Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Javier"
    " Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía"
    " Luis Manuel Maria María Marie Mark Mary Matthew Michael Michel Miguel Monika Nathalie"
    " Nicolas Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan"
    " Susan Thomas Ursula William Wolfgang"
).split()

# Context keywords indicating that the following number or code is not PII.
IMPERSONAL_CUES = (
    "version|release|build|isbn|ean|sku|order|invoice|tracking|serial|section"
    "|commit|checksum|digest|sha1|sha256|md5"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$")
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class EntityType:
    """Detection and validation rules for one PII entity type.

    ``pattern`` extracts candidates and only runs on texts that match the cheaper ``needs``
    prefilter. ``is_valid`` validates the format. ``known`` and ``harmless`` are positive and
    negative gazetteers, expressed as regexes over the value. ``cues`` are context keywords that
    often precede it. Valid spans of a base type are always treated as PII.
    """

    name: str
    pattern: str
    cues: str
    needs: str | None = "[0-9]"
    is_valid: Callable[[Column], Column] | None = None
    known: str | None = None
    harmless: str | None = None
    is_base: bool = False


_PHONE_CUES = (
    "phone|tel|telephone|telefon|téléphone|teléfono|mobile|cell|call|fax|whatsapp"
)
_MAIL_CUES = "mail|email|mailto|contact|write|courriel|correo"
_GIVEN_NAME_PATTERN = f"^(?:{'|'.join(GIVEN_NAMES)}) "

ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        needs="@",
        is_valid=lambda value: F.lit(True),
        known=r"(?i)@(?:gmail|googlemail|yahoo|outlook|hotmail|icloud|gmx|proton|orange)\.",
        harmless="(?i)^(?:info|support|sales|admin|no-?reply|postmaster|webmaster)@",
        is_base=True,
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "ip|ipv4|address|host|client|login",
        is_valid=_is_ipv4_address,
        harmless=r"^(?:0|10|127|255|192\.168|169\.254)\.",
        is_base=True,
    ),
    EntityType(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
        is_valid=_passes_luhn,
        known="^(?:4|5[1-5]|3[47]|6011)",
        is_base=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        known=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)",
        is_base=True,
    ),
    EntityType(
        "local_phone",
        r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}",
        _PHONE_CUES,
        is_valid=lambda value: value.rlike(r"^(?:\([2-9]..\)|[2-9]..[.-]|0[1-9][ .])"),
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    EntityType(
        "national_id",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        "ssn|social security|taxpayer",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    EntityType(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        "iban|account|konto|compte|cuenta",
        is_valid=_passes_mod_97,
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    EntityType(
        "secret",
        "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        "token|secret|password|passwd|key|apikey|bearer|credential",
        known="^(?:AKIA|AIza|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
    ),
    EntityType(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _MAIL_CUES,
        needs=r"[\[(]",
        is_valid=lambda value: value.rlike("[A-Za-z]{2}$"),
    ),
    EntityType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        "mr|mrs|ms|dr|prof|herr|frau|mme|monsieur|señor|señora|name|signed|regards",
        needs=None,
        known=_GIVEN_NAME_PATTERN,
        harmless=f"^(?!{_GIVEN_NAME_PATTERN})",
    ),
)

BASE_ENTITY_TYPES = tuple(
    entity_type.name for entity_type in ENTITY_TYPES if entity_type.is_base
)


def dispatch_by_entity_type(
    build_expr: Callable[[EntityType], Column | None],
) -> Column:
    """Select the ``build_expr`` expression for the row's entity type, or null if it has none.

    The ``kind`` column is an index into ``ENTITY_TYPES``.
    """
    branches = (
        (i, build_expr(entity_type)) for i, entity_type in enumerate(ENTITY_TYPES)
    )
    return F.coalesce(
        *(F.when(F.col("kind") == i, expr) for i, expr in branches if expr is not None)
    )


def is_valid() -> Column:
    """Return whether the span's format is valid, or null if its entity type has no validator."""
    return dispatch_by_entity_type(
        lambda entity_type: entity_type.is_valid
        and entity_type.is_valid(F.col("value"))
    )


def labeler_votes() -> dict[str, Column]:
    """Return the votes of the format, boundary, gazetteer and context labeling functions."""
    value = F.col("value")
    left_context = F.lower("before")

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(
            rf"(?<!\p{{L}})(?:{cues})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
        )

    is_embedded = left_context.rlike(r"[\p{L}\p{N}]\z") | F.col("after").rlike(
        r"^(?:\p{L}|[.-]?\p{N})"
    )
    is_known = dispatch_by_entity_type(
        lambda entity_type: entity_type.known and value.rlike(entity_type.known)
    )
    is_harmless = dispatch_by_entity_type(
        lambda entity_type: entity_type.harmless and value.rlike(entity_type.harmless)
    )
    return {
        "form": vote(F.col("is_valid"), ~F.col("is_valid")),
        "edges": vote(F.lit(False), is_embedded),
        "gazetteer": vote(is_known, is_harmless),
        "context": vote(
            dispatch_by_entity_type(
                lambda entity_type: is_preceded_by(entity_type.cues)
            ),
            is_preceded_by(IMPERSONAL_CUES),
        ),
    }


def span_features() -> dict[str, Column]:
    """Return span features unused by the labeling functions, to help the classifier generalize."""
    value = F.col("value")
    left_context = F.col("before")
    return {
        "assigned": left_context.rlike(r"""[:=]\s*["']?\z"""),
        "quoted": left_context.rlike(r"""["'<]\z"""),
        "grouped": value.rlike("[0-9][ -][0-9]"),
        "monotonous": value.rlike(r"(.)\1{5}"),
    }
