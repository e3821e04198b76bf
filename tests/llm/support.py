"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import Column, DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "123 456",
    "Ünïcödé İstanbul ΣΑΣ 漢字 🙂 x y\x00z\x1c\x85 \r\n\t",
    "It's what they'll say:  don't\n\n  stop ",
    "x" * 70_000,
    "long text, " * 60_000,
    "twice",
    "twice",
]


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def values(spark: SparkSession, texts: list[str | None], column: Column) -> list:
    """Evaluate ``column`` on each text and return the results in input order."""
    result_df = create_documents_df(spark, texts).select(
        "doc_id", column.alias("value")
    )
    return result_df.toArrow().sort_by("doc_id")["value"].to_pylist()


def generate_words(rng: random.Random, syllables: str, count: int) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]
