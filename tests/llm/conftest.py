"""Small tables of invented text for the corpus tools."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with the other columns null or clashing in name."""

    def build(rows, **more):
        columns = {"lang": "string", "source": "string", "n_words": "string", "score": "string", **more}
        schema = "doc_id long, text string, " + ", ".join(f"{name} {kind}" for name, kind in columns.items())
        return spark.createDataFrame([(*row, *[None] * (2 + len(columns) - len(row))) for row in rows], schema).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: null, empty, blank, one word, very long, equal, and runs of few different words."""
    draw = random.Random(5)
    runs = [" ".join(draw.choice("abcde") for _ in range(draw.randint(1, 40))) for _ in range(60)]
    texts = [None, "", " \n\t ", "wort", "wort", "é ü\n\né ü", "word " * 30_000, *runs, runs[0], runs[1] + " z", "\n".join(runs[:4])]
    return list(enumerate(texts))
