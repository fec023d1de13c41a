"""Small tables of documents for the text operators, odd rows included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    rows = [(first_id + i, text, "en", "made-up", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Invented texts: nulls, blanks, one very long text, copies, near copies and shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(120), prose(300)
    texts: list[str | None] = [None, "", "   \n\t", "one", "ONE", "one two three", "!!! ... ???", "日本語 のテキスト"]
    texts += [prose(rng.randint(5, 200)) for _ in range(30)]
    texts += [base] * 3
    for _ in range(5):
        edited = base.split(" ")
        edited[rng.randrange(300)] = "changed"
        texts.append(" ".join(edited))
    texts += [f"{prose(40)}\n{passage}\n{prose(40)}" for _ in range(4)]
    texts += [f"{passage}\n{passage}", prose(9000), "x" * 5000, "ab" * 900]
    return texts
