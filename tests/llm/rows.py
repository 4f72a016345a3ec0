"""Small tables for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

VOICES = "ba de fi go lu ma ne po ri sa te vu wo xi zu".split()


def prose(seed: int, words: int) -> str:
    """Meaningless words of two or three syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(VOICES, k=pick.choice((2, 3)))) for _ in range(words))


def documents(spark, texts: list[str | None]):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    rows = [(k, text, "id", k % 3, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, masked string, score int, word string").repartition(3)


ODD_TEXTS = [None, "", "   \n\t ", "one", "é 漢字 🙂 　x", "a" * 5000, " ".join(["same"] * 3000)]
