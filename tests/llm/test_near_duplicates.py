from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from dictforge.llm.components import connected_components
from dictforge.llm.near_duplicates import SIZE, keep_one_of_each, near_duplicates, signatures, weighted_shingles
from dictforge.llm.text import text_blocks
from tests.llm.conftest import prose


def similarity(a: str, b: str) -> float:
    def bag(t):
        w = t.split()
        return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else Counter([tuple(w)] if w else [])

    one, two = bag(a), bag(b)
    return sum((one & two).values()) / max(1, sum((one | two).values()))


def edited(text: str, seed: int, changes: int) -> str:
    words, pick = text.split(), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"edit{pick.random():.6f}"
    return " ".join(words)


def test_signatures_estimate_weighted_similarity():
    base = prose(3, 400)
    for other in (edited(base, 1, 10), edited(base, 2, 40), base + " " + base[:1200], " ".join([base] * 3)):
        blocks = [(data, offsets) for _, data, offsets in text_blocks(pa.array([base, other]))]
        agree = np.mean([np.equal(*signatures(*weighted_shingles(*blocks[0]), 2)) for _ in range(1)])
        truth = similarity(base, other)
        assert abs(agree - truth) < 4 * (truth * (1 - truth) / SIZE) ** 0.5 + 0.01


def classes(texts: list[str]) -> dict[int, int]:
    """Class of each text by comparing all pairs."""
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if root(i) != root(j) and (a == b or similarity(a, b) >= 0.8):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: root(i) for i in range(len(texts))}


def found_classes(spark, texts: list[str]) -> dict[int, int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}


def test_classes_match_all_pairs(spark):
    texts = [prose(i, 30 + 7 * (i % 40)) for i in range(60)]
    texts += [edited(texts[i % 20], i, 1 + i % 5) for i in range(120)] + texts[5:9] + ["a b", "a b", "b a"]
    assert found_classes(spark, texts) == classes(texts)


def test_edited_copies_meet_through_their_originals(spark):
    # Copies resemble their original but not each other, and the originals share half their text.
    shared = prose(900, 150)
    originals = [f"{shared} {prose(901 + i, 150)}" for i in range(6)]
    texts = [edited(originals[i % 6], i, 5) for i in range(150)] + originals
    expected = classes(texts)
    assert len(set(expected.values())) < 12
    assert found_classes(spark, texts) == expected


def test_one_document_of_each_class_stays(odd_documents, no_documents):
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    # Null and empty texts are copies of each other.
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, [1, 3, 5, None, 6, 7, 8, 9]))
    assert keep_one_of_each(no_documents).count() == 0


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 200)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 4000), (4000, 6000)]
    random.Random(1).shuffle(pairs)
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect():
        found[r.root].add(r.node)
    assert {k: len(v) for k, v in found.items()} == {0: 200, 1000: 199, 4000: 2}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
