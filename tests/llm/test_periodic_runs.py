from __future__ import annotations

import random

import numpy as np

from dictforge.llm.periodic_runs import find_runs, periodic_runs, run_report


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    """Every (start, length, period), comparing all words at every distance."""
    least = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                least.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in least.items())


def made_up_words(pick: random.Random) -> list[int]:
    """Words with many runs: repeats within repeats, repeats with slips, Fibonacci and
    Thue-Morse words, or few different words."""
    kind, size = pick.randrange(6), pick.randint(0, 400)
    if kind == 0:
        return [pick.randrange(2) for _ in range(size)]
    if kind == 1:
        return [bin(i).count("1") % 2 for i in range(size)]
    if kind == 2:
        a, b = [0], [0, 1]
        while len(b) < size:
            a, b = b, b + a
        return b[pick.randint(0, 5):size]
    words = [pick.randrange(3) for _ in range(pick.randint(1, 6))]
    while len(words) < size:
        words = words * pick.randint(1, 9) + words[:pick.randint(0, len(words))]
        if kind > 3:
            words += [pick.randrange(4) for _ in range(pick.randint(0, 3))]
        if kind == 5:
            words = words + words[-pick.randint(1, len(words)):]
    return words[:900]


def test_finds_exactly_the_runs_of_the_definition():
    pick = random.Random(5)
    for _ in range(150):
        texts = [made_up_words(pick) for _ in range(pick.randint(1, 8))]
        first = np.cumsum([0, *map(len, texts)])
        names = np.random.default_rng(1).integers(0, 1 << 63, 8).astype(np.uint64)
        text, runs = find_runs(names[np.array(sum(texts, []), dtype=np.int64)], first)
        for i, words in enumerate(texts):
            assert [tuple(r) for r in runs[text == i].tolist()] == runs_by_definition(words), words


def test_repeats_are_dropped_after_the_first_period(spark):
    rows = spark.createDataFrame([(1, "so  " + "la la\tli " * 6 + "end"), (2, "a b " * 5)], "doc_id long, text string")
    first, second = periodic_runs(rows).orderBy("doc_id").collect()
    assert [tuple(r) for r in first.runs] == [(1, 18, 3)] and first.collapsed == "so la la li end"
    assert second.runs == [] and second.collapsed == " ".join(["a b"] * 5)
    row = run_report(rows).orderBy("doc_id").first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 1, 18, 3, 6000)


def test_odd_documents(spark, odd_documents):
    given = odd_documents.withColumn("runs", odd_documents.score)
    rows = periodic_runs(given).collect()
    assert len(rows) == given.count() and {r.doc for r in rows} == {"doc"}
    assert sorted(r.collapsed for r in rows) == sorted(
        b" ".join((r.text or "").encode().split()).decode() for r in given.collect())
    report = run_report(odd_documents).where("doc_id = 3").first()
    assert report.n_runs == 0 and report.start is None and report.exponent_milli is None


def test_no_documents(spark, no_documents):
    assert run_report(no_documents).count() == 0
