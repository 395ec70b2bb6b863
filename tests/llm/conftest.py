"""Small document tables, built here, with the odd rows that real corpora hold."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka lo mi ne ru sta vi wo xe zu".split()


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(n)]
    return ". ".join(" ".join(words[k:k + 9]) for k in range(0, n, 9))


ODD_TEXTS = [None, "", "   \n\t ", "é", "one two", prose(1, 30_000), "x" * 9_000, "A.\nA.\nA.\n", "no\x00stop \x85 end",
             prose(2, 80), prose(2, 80), prose(2, 80).upper()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, id long, kept boolean, label string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, null sources and languages, a repeated row, and columns that clash with results."""
    rows = [(k, t, None if k % 3 else "en", None if k % 4 == 0 else f"s{k % 2}", None, 1, 7, True, "x")
            for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")
