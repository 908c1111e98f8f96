"""Synthetic texts and DataFrame helpers shared by the text operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zi an el or ust ing ent".split()
)
_rng = random.Random(0)
WORDS = list(
    dict.fromkeys(
        "".join(_rng.choices(_SYLLABLES, k=_rng.randint(1, 4))) for _ in range(4000)
    )
)


def generate_text(seed: int, num_words: int = 200) -> str:
    """Generate synthetic text with Zipf-like word frequencies."""
    weights = [1 / rank for rank in range(5, len(WORDS) + 5)]
    return " ".join(random.Random(seed).choices(WORDS, weights, k=num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "İstanbul ÉCOLE Straße ǅ 𝔘𝔫𝔦 😀 日本語 a\N{NO-BREAK SPACE}b c\N{LINE SEPARATOR}d e\x1cf g\x85h \x00",
    "\N{ZERO WIDTH NO-BREAK SPACE}starts with a mark\r\nand has\r\nand has\r\n\n\n \n \nlines",
    "x" * 300_000,
    generate_text(1, 70_000),
]


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame, numbered from 0 unless ``ids`` are given."""
    return table(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns that collide with an operator's internal names, plus one whose name needs quoting."""
    dummy_col = F.create_map(F.lit("made"), F.lit("up"))
    return df.withColumns(
        dict.fromkeys(
            [*names, "doc", "id_hash", "content_hash", "count", "odd.name"], dummy_col
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
