"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, Shard string, copies string, `size` string"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n))


def documents(spark, texts, first=0):
    """Rows with odd columns whose names clash with those that operators add."""
    rows = [(first + i, t, f"s{i % 3}" if i % 5 else None, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty, blank, short and very long texts, repeated rows and ids."""
    long = words(30_000, 1)
    rows = [(1, None, None, None, None, None), (2, "", "a", None, None, None), (3, " \n ", "a", "x", None, None),
            (None, "no id here", "b", None, None, None), (None, None, None, None, None, None), (4, long, "b", None, None, None),
            (5, long + " end", "b", None, None, None), (6, "one two", "c", None, None, None),
            (7, "same row again and again", "c", None, None, None), (7, "same row again and again", "c", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
