"""Small odd tables that the corpus tests share."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated, junk, very long, non-ASCII."""
    rng = random.Random(7)
    vocabulary = [f"{a}{b}é{c}" if c % 3 else f"{a}{b}{c}" for a in "Bcdf" for b in "aeio"
                  for c in range(9)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 300))) for _ in range(30)]
    junk = ["a b c d e f g h " * 9, "### $$$ word " * 30, "one line here\n" * 12, "x" * 5000]
    return [None, "", "  \n\t ", *prose, *prose[:6], *junk,
            prose[0].replace(" ", "\n"), " ".join(prose), prose[1] + " \x1c" + prose[2]]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a repeated row, a repeated key, a null key and a clashing column."""
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), "x")
            for i, t in enumerate(odd_texts())]
    rows += [rows[5], (7, "another text under a used id", None, "b", 1, None),
             (None, rows[8][1], "en", "a", 3, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
