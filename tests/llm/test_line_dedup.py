from __future__ import annotations

import random
from collections import Counter, defaultdict

from dictforge.llm.line_dedup import remove_boilerplate, rows_of
from tests.llm.conftest import prose


def test_matches_plain_counting(spark):
    rows = []
    for i in range(300):
        lines = [*prose(i, 36).split("\n"), "All rights reserved. "[: 20 + i % 2]]
        lines += [f"shared by {k}" for k in (3, 9, 10, 11, 40) if i % 50 < k]
        rows.append((i, "\n".join(lines), f"site{i % 50}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in text.split("\n"):
            sites[line.strip()].add(site)
    wide = {line for line, on in sites.items() if len(on) >= 10}
    assert {"shared by 10", "shared by 11", "All rights reserved."} <= wide and "shared by 9" not in wide
    left = defaultdict(int)
    texts = {i: text for i, text, _ in rows}
    for r in remove_boilerplate(docs, min_sites=10).collect():
        own = texts[r.doc_id].split("\n")
        assert [x for x in own if x.strip() not in wide] == [x for x in r.text.split("\n") if x.strip() not in wide]
        assert r.n_removed == len(own) - len(r.text.split("\n"))
        for line in r.text.split("\n"):
            left[line.strip()] += line.strip() in wide
    assert {left[line] for line in wide} == {1}


def test_a_site_with_a_third_of_the_rows_hides_no_boilerplate(spark):
    pick = random.Random(3)
    texts = {i: [prose(i)] for i in range(600)}
    passages = [" ".join(prose(1_000 + k).split()) for k in range(40)]
    for passage in passages:
        for i in pick.sample(range(600), 15):
            texts[i].append(passage)
    rows = [(i, "\n".join(lines), "site0" if i % 3 == 0 else f"site{pick.randint(1, 19)}") for i, lines in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = Counter(line for r in remove_boilerplate(docs).collect() for line in r.text.split("\n"))
    assert [left[passage] for passage in passages] == [1] * len(passages)


def test_odd_rows_pass_unchanged(odd_documents, no_documents):
    out = remove_boilerplate(odd_documents)
    assert out.columns == [*odd_documents.columns, "n_removed"]
    assert sorted(map(str, out.drop("n_removed").collect())) == sorted(map(str, odd_documents.collect()))
    assert remove_boilerplate(no_documents).count() == 0


def test_common_lines_are_not_shuffled(spark):
    lines = spark.createDataFrame([(i % 7, i) for i in range(70)], "line long, doc long")
    listed = spark.createDataFrame([(1, True, "a"), (2, False, "b"), (9, False, "c")], "line long, common boolean, first string")
    got = sorted(tuple(r) for r in rows_of(lines, listed).collect())
    assert got == sorted((i % 7, i, " ab"[i % 7]) for i in range(70) if i % 7 in (1, 2))
