"""Small made-up corpora shared by the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    """``n`` invented words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one word, one very long text, unusual characters."""
    return [None, "", " \n\t ", "word", words(1, 60_000), "é€😀 \x1c x́ . . ..", "same text here", "same text here"]


def documents(spark, texts: list[str | None], partitions: int = 3):
    """A documents table with a null source, and columns whose names an operator might use itself."""
    rows = [(k, t, None if k % 5 == 4 else "en", None if k % 3 == 2 else "hot", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return docs.selectExpr("*", "'x' AS score", "1 AS key", "2 AS blob", "3 AS component_id", "4 AS id", "5 AS word")
