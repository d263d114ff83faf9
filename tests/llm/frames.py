"""Small tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_shingles int"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=4)) for _ in range(count)]


def documents(spark, texts):
    """A documents table with a column whose name clashes with one that an operator returns."""
    return spark.createDataFrame([(i, text, None if i % 3 else "en", f"s{i % 2}", -1) for i, text in enumerate(texts)],
                                 DOCS)
