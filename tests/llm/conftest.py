"""Shared helpers of the text operator tests: tables are small and made up for each test."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score string, text_key long"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators use inside."""
    return lambda rows: spark.createDataFrame([(i, t, None, "x", 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts: random words, exact and near copies, shared passages, and odd rows."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 7))) for _ in range(400)]
    write = lambda n: " ".join(draw.choices(words, k=n))
    texts: list[str | None] = [write(draw.randint(1, 300)) for _ in range(40)]
    passage = write(80)
    texts += [write(60) + "\n" + passage + "\n" + write(60) for _ in range(5)]
    for source in texts[:10]:
        edited = source.split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [source, " ".join(edited)]
    texts += [None, "", " ", "\n\t ", "one", "One two  three", "one two three", "x" * 5000,
              "ab" * 900, write(20_000)]
    return [*enumerate(texts), (3, texts[3]), (None, texts[4]), (None, None)]
