"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

LONG = " ".join(f"word{i}" for i in range(30_000))
ODD_TEXTS = [None, "", "   \n\t ", "a", "x" * 50_000, LONG, "  two  spaces \r\n é ß\u0000", "中文 😀 ́e"]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULL, empty, blank and very long texts, a repeated row, and columns with clashing names."""
    rows = [(i, text, "en", "s", "x", 1) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[3], (100, "a", None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, tokens string, node int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def unnamed_docs(spark, odd_docs):
    """The odd rows, and three rows without an id."""
    rows = [(None, text, "en", "s", "x", 1) for text in ("a", "no id", "no id")]
    return odd_docs.union(spark.createDataFrame(rows, odd_docs.schema))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
