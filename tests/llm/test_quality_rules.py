from __future__ import annotations

import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from dictforge.llm.quality_rules import (QUANTILES, RULES, STRATUM, apply_quality_rules, at_most_chance, safe_cutoffs,
                                         text_measures)
from tests.llm.conftest import prose


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, hit = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            hit.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measures_match_plain_counting(spark, odd_documents):
    extra = [prose(1, 50) + "\n" + prose(1, 50), "a b c d e f g h " * 20, "x | y #   z\x1cq\x85w", "same\nsame\n\nsame ", "w " * 7]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame(list(enumerate(extra, 100)), "doc_id long, text string"))
    got = text_measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = [(r.doc_id, *plain_measures(r.text)) for r in docs.collect()]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in got.collect())


def test_binomial_tail(spark):
    cases = [(0, 10), (1, 50), (3, 100), (0, 1), (40, 5000)]
    rows = spark.createDataFrame(cases, "k long, n long").withColumn("p", at_most_chance(F.col("k"), F.col("n"), 0.05)).collect()
    for r in rows:
        exact = sum(comb(r.n, i) * 0.05 ** i * 0.95 ** (r.n - i) for i in range(r.k + 1)) if r.k < 0.05 * r.n else 1.0
        assert abs(r.p - exact) < 1e-9


def test_good_text_is_kept_and_junk_is_not(spark):
    # Made-up junk: every word of the bad texts ends in marks.
    rows = [(i, prose(i, 120)) if i % 5 else (i, re.sub(r"\b ", "*** ", prose(i, 120))) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = apply_quality_rules(docs, docs.where("doc_id % 5 > 0").select("doc_id"))
    kept = {r.doc_id for r in out.where("kept").collect()}
    good = {i for i, _ in rows if i % 5}
    assert len(good - kept) <= 0.04 * len(good) and not kept - good


def test_odd_rows(odd_documents, no_documents):
    out = apply_quality_rules(odd_documents, no_documents)
    assert out.count() == 11
    assert not out.where("n_words < 20 and not base_failed or failed is null or kept is null").count()
    assert apply_quality_rules(no_documents, no_documents).count() == 0


def test_columns_named_like_results_or_steps(spark):
    docs = spark.createDataFrame([(1, prose(1), 7, "a", "b", "c")],
                                 "doc_id long, text string, n_words int, stratum string, row string, cutoffs string")
    out = apply_quality_rules(docs, docs.select("doc_id")).first()
    assert (out.n_words, out.stratum, out.row, out.cutoffs, out.kept) == (60, "a", "b", "c", True)


def test_cutoffs_are_the_strictest_proven_ones(spark):
    rows = [(i, prose(i, 120 + i % 3 * 200) + " #" * (i % 40) + " …" * (i % 23)) for i in range(3_000)]
    measures = text_measures(spark.createDataFrame(rows, "doc_id long, text string"))
    good = measures.where("doc_id % 3 > 0")
    got = {r.stratum: r.cutoffs for r in safe_cutoffs(measures, good, 0.2, 0.05).collect()}
    columns = {rule: f"coalesce(try_divide({formula.replace(' / ', ', ')}), 0.0)" for rule, formula in RULES.items()}
    tried = measures.selectExpr(*[f"percentile_approx({v}, array({', '.join(map(str, QUANTILES))}), 1000) as `{r}`"
                                  for r, v in columns.items()]).first().asDict()
    tests = 3 * sum(len(set(cutoffs)) for cutoffs in tried.values())
    expected = {}
    texts = good.selectExpr(f"{STRATUM} as stratum", *[f"{v} as `{r}`" for r, v in columns.items()]).collect()
    for stratum in {r.stratum for r in texts}:
        own = [r for r in texts if r.stratum == stratum]
        for rule, cutoffs in tried.items():
            for cutoff in sorted(set(cutoffs), reverse=True):
                k, n, rate = sum(r[rule] > cutoff for r in own), len(own), 0.2 / len(RULES)
                if sum(comb(n, j) * rate ** j * (1 - rate) ** (n - j) for j in range(k + 1)) <= 0.05 / tests:
                    expected.setdefault(stratum, {})[rule] = cutoff
    assert got == expected and len(got) == 2
