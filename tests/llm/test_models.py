"""Held-out accuracy of the trained models, and what they make of odd rows."""

from __future__ import annotations

import re

import pytest

from dictforge.llm.language import document_languages, identify_languages, learn_languages
from dictforge.llm.quality_model import document_quality, learn_quality, score_quality
from dictforge.llm.storage import corpus_table
from dictforge.llm.toxicity import document_toxicity, learn_toxicity, maximal_segments, toxic_passages
from tests.conftest import data_dir


def accuracy(spark, found, truth: str, table: str) -> float:
    labels = corpus_table(spark, data_dir("sf0.1"), table).select("doc_id", truth)
    predicted = "lang_pred" if truth == "lang" else "predicted"
    return found.where("held_out").join(labels, "doc_id").selectExpr(f"avg(cast({truth} = {predicted} as int))").first()[0]


def test_languages_of_held_out_documents(spark):
    found = document_languages(spark, data_dir("sf0.1"))
    assert accuracy(spark, found, "lang", "documents") > 0.99
    assert found.where("score < 0 or score > 1 or lang_pred is null").count() == 0


def test_quality_of_held_out_documents(spark):
    assert accuracy(spark, document_quality(spark, data_dir("sf0.1")), "quality", "labels") > 0.95


def test_toxicity_of_held_out_documents(spark):
    assert accuracy(spark, document_toxicity(spark, data_dir("sf0.1")), "toxic", "labels") > 0.95


def test_odd_rows(spark, odd_documents, no_documents):
    for examples in (odd_documents, no_documents):
        labelled = examples.selectExpr("text", "cast(doc_id % 2 as int) as label")
        languages = identify_languages(odd_documents, learn_languages(examples)).collect()
        assert {r.doc_id for r in languages if r.lang_pred == "und"} >= {3, 4, 5, 7}
        quality = score_quality(odd_documents, learn_quality(labelled)).collect()
        toxic = toxic_passages(odd_documents, learn_toxicity(labelled)).collect()
        for rows in (languages, quality, toxic):
            assert len(rows) == 11 and all(0 <= r.score <= 1 for r in rows)
    for scored in (identify_languages(no_documents, learn_languages(no_documents)),
                   score_quality(no_documents, learn_quality(labelled)), toxic_passages(no_documents, learn_toxicity(labelled))):
        assert scored.count() == 0


@pytest.mark.parametrize("text", ["++--+", "+-+-----+++-+", "----", "+", "-+--++-+---+-++--+", "+++---+++-------++"])
def test_segments_are_maximal(text):
    scores = [1.0 if c == "+" else -0.7 for c in text]

    def total(i, j):
        return sum(scores[i:j])

    def parts(i, j):  # by definition: take the best segment, then look on both sides of it
        best = max(((round(total(a, b), 9), a - b, -a) for a in range(i, j) for b in range(a + 1, j + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a = -best[2]
        b = a - best[1]
        return [*parts(i, a), (a, b - 1), *parts(b, j)]

    hits = [(m.start(), 1.0) for m in re.finditer(r"\+", text)]
    found = maximal_segments(hits, 0.7)
    assert [(a, b) for a, b, _ in found] == parts(0, len(text))
    assert [score for _, _, score in found] == pytest.approx([total(a, b + 1) for a, b in parts(0, len(text))])
