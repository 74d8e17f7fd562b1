"""Small document tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Columns beyond the usual ones, named like columns that operators use inside.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "size bigint, row string, key string, plan string, taken string, site string, lines string, spans string, score string"
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows`` are (doc_id, text, source)."""
    full = [(i, t, "en", s, len(t) if t is not None else None, 7, *["x"] * 8) for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, repeated rows and a long text."""
    return [
        (None, "a text without id", "s"), (None, None, None), (1, None, "s"), (2, "", "s"), (3, " \n\t ", None),
        (4, "the same row twice here", "s"), (4, "the same row twice here", "s"), (5, "é ß 漢字 \U0001f600 mixed", "s"),
        (6, "word " * 30_000, "s"), (-7, "a negative id", ""),
    ]


def words(draw: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))
