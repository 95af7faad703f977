"""Synthetic texts and edge-case tables that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "words",
    "Score",
    "kept",
    "digest",
    "key",
    "row",
    "record",
    "bucket",
    "count",
    "held_0",
    "tokens",
    "label",
    "labels",
    "notices",
    "fingerprint",
    "token_ids",
    "encoded",
    "strength",
    "spans",
    "start",
    "slot",
    "origin",
    "a.b",
)

# Texts with unusual whitespace, casing and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "ÀÉ İstanbul ΟΔΟΣ K straße é ́a",
    "no break wide line\x85next\x1csep",
    "日本語のテキスト、です。 🧪🧪 ١٢٣ ½",
    "nul\x00byte \x00 alone",
    "it's they'll we'RE 'tis ''s  'd\n'm'",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|endoftext <|ENDOFTEXT|>",
    "same\nsame\n\n \n \nsame\r\nsame",
    "a a a a a aaaaaaa        \n\n\n",
]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate random text with Zipf-like word frequencies, favoring the start of the vocabulary."""
    weights = [1 / rank for rank in range(5, 5 + len(VOCABULARY))]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=n_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, duplicates, IDs with multiple texts and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]))
    return [
        *rows,
        (50, generate_text(2)),
        (50, generate_text(2)),
        (51, generate_text(2)),
        (51, generate_text(3)),
        (None, generate_text(4)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_input_columns_preserved(
    df: DataFrame, added_columns: Iterable[str] = ()
) -> None:
    """Assert that the columns from ``with_clashing_columns`` are unchanged, unless replaced by ``added_columns``."""
    added_columns = list(added_columns)
    preserved_columns = [
        name for name in CLASHING_NAMES if name.lower() not in added_columns
    ]
    assert df.columns == ["doc_id", "text", *preserved_columns, *added_columns]
    table = df.toArrow()
    assert {
        value for name in preserved_columns for value in table[name].to_pylist()
    } == {"mine"}


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, column: str) -> dict:
    return {
        row["doc_id"]: row[column] for row in collect_dicts(df.select("doc_id", column))
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
