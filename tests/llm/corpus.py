"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words stay\x0btogether",
    "ÉCOLE école İstanbul 😀 漢字 \x00 end",
    "a" * 30_000,
    "x " * 3_000,
    "line\nline\n\n \n \nline \nline",
]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "size",
    "words",
    "row",
    "key",
    "node",
    "digest",
    "unwanted",
    "used",
    "a.b",
)


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "to", "in", "a"]

    def generate_word() -> str:
        return "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(4, 11)))

    return [
        rng.choice(stop_words) if rng.random() < 0.33 else generate_word()
        for _ in range(num_words)
    ]


def text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**6)}"
    return edited_words


def table(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts: Mapping[int, str | None] | list) -> DataFrame:
    """Create a documents DataFrame, using mapping keys or list indexes as ``doc_id``.

    Includes extra columns that must not affect an operator's results.
    """
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def make_dirty_documents(spark: SparkSession, body: str) -> DataFrame:
    """Create documents with a duplicate row (id 1), conflicting texts (id 2) and a null id."""
    rows = [(1, body), (1, body), (2, None), (2, body), (None, body)]
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
