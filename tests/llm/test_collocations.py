from __future__ import annotations

import random
import re
from collections import Counter as Tally
from collections import defaultdict

import numpy as np
import pytest

from dictforge.llm.collocations import collocations
from dictforge.llm.counting_filter import Counter, pack, permuted, recovered, summed, unpack


def collocations_by_definition(docs: list, longest: int, least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Tally), Tally()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, rows = totals[lang], []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(b >= a and len(longer) > len(phrase) and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
                   for longer, b in f.items()):
                continue
            score, _, left, right = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, n, -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [7, 1000])
def test_equals_the_definition(spark, top):
    pick = random.Random(2)
    words = ["Sun", "sun", "é", "É", "moon", "(star)", "x y", "tide", "a", "b"]
    docs = [("".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", " \x0b"])
                     for _ in range(pick.randint(0, 60))), pick.choice(["en", "fr", None, "und"])) for _ in range(80)]
    docs += [(None, "en"), ("", None), ("a b a b a b " * 50, "de"), ("one two three", "xx")]
    rows = spark.createDataFrame([(t, x, 1, 2) for t, x in docs], "text string, lang string, n int, rank int").repartition(5)
    found = collocations(rows, 4, 6, top).collect()
    assert sorted(tuple(r) for r in found) == collocations_by_definition(docs, 4, 6, top)


def test_odd_and_no_documents(spark, odd_documents, no_documents):
    assert collocations(no_documents).count() == 0
    docs = [(r.text, r.lang) for r in odd_documents.collect() if len(r.text or "") < 10_000]
    short = odd_documents.where("coalesce(length(text), 0) < 10000")
    assert sorted(tuple(r) for r in collocations(short, 3, 3).collect()) == collocations_by_definition(docs, 3, 3, 2000)


def test_filters_are_lossless():
    random_ids = np.random.default_rng(1)
    ids = random_ids.integers(0, 1 << 63, (3, 5_000)).astype(np.uint64)[:, random_ids.integers(0, 5_000, 20_000)]
    assert (recovered(permuted(ids)) == ids).all()
    counter, tally = Counter(3, 4, limit=3_000), Tally(map(tuple, ids.T.tolist()))
    found = [f for i in range(0, 20_000, 700) for f in counter.add(ids[:, i:i + 700])] + list(counter.filters())
    merged = Tally()
    for number, packed in found:
        numbers, counts = unpack(packed, 3, number, 4)
        assert ((numbers[0] >> np.uint64(60)) == number).all()
        merged.update(dict(zip(map(tuple, recovered(numbers).T.tolist()), counts.tolist())))
    assert merged == tally


def test_sequences_with_the_same_first_number_stay_apart():
    numbers = np.array([[5, 5, 5, 5, 9], [2, 1, 2, 1, 1]], dtype=np.uint64)
    distinct, counts = summed(numbers, np.array([1, 300, 1, 1, 7]))
    assert distinct.T.tolist() == [[5, 1], [5, 2], [9, 1]] and counts.tolist() == [301, 2, 7]
    again, same = unpack(pack(distinct, counts, 0), 2, 0, 0)
    assert (again == distinct).all() and (same == counts).all()
