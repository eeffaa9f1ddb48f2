"""Synthetic texts and DataFrame helpers for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  words ",
    "12 + 34 = 46?",
    "Zoë's café, naïve. İstanbul ΟΔΟΣ é\r\n\n  語句　🙂  x\x00y\x1c z",
    "a" * 20_000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those used by operators, plus one that requires quoting."""
    return df.withColumns(
        {name: lit("mine") for name in ("key", "_key", "c0", "id", "a.b", *names)}
    )
