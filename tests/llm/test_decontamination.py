from __future__ import annotations

import re

from dictforge.llm.decontamination import benchmark_overlap, remove_contaminated
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_overlap(text: str, items: list[tuple[str, str]]) -> tuple:
    def words(t):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, content in items:
        theirs = words(content)
        size = min(13, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_matches_plain_comparison(spark, odd_documents):
    items = [(str(i), prose(1000 + i, 30)) for i in range(30)]
    items += [("short", "Alpha, beta GAMMA"), ("single", "zyzzy"), ("none", "..."), ("null", None), ("9", prose(1009, 30)), ("long", prose(1, 60))]
    texts = []
    for i in range(120):
        passage = WORD.findall(prose(1000 + i % 30, 30))
        part = " -- ".join(passage[i % 7:i % 7 + 8 + i % 12]).upper() if i % 3 else ""
        texts.append((1000 + i, f"{prose(i + 50, 40)} {part} {prose(i + 90, 9)} {'alpha beta; gamma' * (i % 4 == 0)}{' zyzzy' * (i % 9 == 0)}"))
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, benchmark).collect()]
    expected = [(r.doc_id, *plain_overlap(r.text, items)) for r in docs.collect()]
    assert sum(n > 0 for _, _, n, _ in expected) > 50
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_clean_documents_stay_whole(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, prose(1, 60))], "item_id long, text string")
    left = remove_contaminated(odd_documents, benchmark)
    assert left.columns == odd_documents.columns
    expected = [r for r in odd_documents.collect() if r.text != prose(1)]
    assert sorted(map(str, left.collect())) == sorted(map(str, expected))
    nothing = benchmark.limit(0)
    assert remove_contaminated(odd_documents, nothing).count() == 11
    assert benchmark_overlap(no_documents, benchmark).count() == 0


def test_columns_named_like_results_or_steps(spark):
    docs = spark.createDataFrame([(1, prose(1), "a", "b", 5), (2, prose(2), "c", "d", 6)],
                                 "doc_id long, text string, _row string, row string, n_words int")
    benchmark = spark.createDataFrame([("1", prose(1))], "item_id string, text string")
    out = benchmark_overlap(docs, benchmark).orderBy("doc_id").collect()
    assert [(r._row, r.row, r.n_words, r.n_hit) for r in out] == [("a", "b", 60, 60), ("c", "d", 60, 0)]
    assert remove_contaminated(docs, benchmark).collect() == docs.where("doc_id = 2").collect()
