"""Small corpora made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {"xx": ["ba", "lo", "mi", "ret", "sun", "ka"], "yy": ["qui", "zo", "wex", "fy", "gur", "pli"]}


def sentence(seed: object, n_words: int, lang: str = "xx") -> str:
    """Made-up words that depend only on the arguments."""
    draw = random.Random(f"{seed}-{lang}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n_words))


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "xx", "a", len(t or "")) for i, t in rows], DOCUMENTS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """NULLs in every column, empty and very long texts, repeated rows, and
    columns whose names the operators use themselves."""
    long = sentence("long", 60_000)
    rows = [
        (1, sentence(1, 80), "xx", "a", 1),
        (1, sentence(1, 80), "xx", "a", 1),
        (2, None, "xx", "a", None),
        (3, "", None, None, 0),
        (4, " \n\t ", "yy", "b", 4),
        (None, sentence(1, 80), None, "a", 1),
        (5, long, "xx", None, len(long)),
        (6, "9" * 50_000 + "a" * 50_000, "yy", "b", 100_000),
        (7, "é 𝒳 " * 40, "yy", "", 160),
        (None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    names = ["id", "row", "mix", "size", "target", "verdict", "spans", "kind", "value", "head", "secrets", "passages"]
    return docs.select("*", *[F.lit(7).alias(n) for n in names])


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS)
