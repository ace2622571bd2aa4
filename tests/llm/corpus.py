"""Test helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.inspection import summarize_plan
from tidemill.sources.formats import from_rows

_SYLLABLES = "ba de ki lo mu na re si to vü za é".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row id key size hash document identity group block spans content anchor a.b".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in words
    ).capitalize()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return from_rows(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each set to the literal "mine"."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.select(*(F.col(f"`{name}`") for name in CONFLICTING_COLUMNS)).collect()
    assert {value for row in rows for value in row} == {"mine"}


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether any operator in the query plan runs in a Python worker."""
    operators = " ".join(summarize_plan(df).operators)
    return any(name in operators for name in ("Python", "Pandas", "Arrow"))
