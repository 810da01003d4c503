from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ta", "vi") for b in ("ba", "de", "fi", "go", "hu", "ja")]


def prose(seed: int, words: int = 60, per_line: int = 12) -> str:
    """Made-up text of random syllables."""
    pick = random.Random(seed)
    out = [pick.choice(WORDS) + pick.choice(["", "n", "s", "ra"]) for _ in range(words)]
    return "\n".join(" ".join(out[i:i + per_line]) for i in range(0, words, per_line))


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents with nulls, blanks, copies, a very long text and clashing columns."""
    long = prose(7, 60_000)
    rows = [(1, prose(1), "s1"), (2, prose(1), "s2"), (2, prose(1), "s2"), (3, None, None), (4, "", "s1"), (5, " \n\t ", "s3"),
            (None, prose(5), "s1"), (6, long, "s2"), (7, "…!?", "s1"), (8, "one", None), (9, "é ñ  ß x \U0001F600", "s1")]
    rows = [(i, t, "en" if t else None, s, len(t or ""), "row", "doc", 5) for i, t, s in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "row string, doc string, score int")


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.limit(0)
