from __future__ import annotations

from corpus_pipeline import STAGES, known_language
from tests.conftest import data_dir


def test_stages_keep_clean_documents(spark, odd_documents):
    docs, counts = odd_documents.select("doc_id", "text", "lang", "source", "n_chars"), []
    for _, stage in STAGES:
        columns = docs.columns
        docs = stage(spark, docs, data_dir("sf0.001"))
        counts.append(docs.count())
        if stage is not STAGES[-1][1]:
            assert docs.columns == columns
    # Texts without letters go, then copies.
    assert counts[:4] == [7, 7, 5, 5]
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == {None, 1, 6, 8, 9}


def test_texts_stay_where_no_language_is_known(spark, odd_documents):
    docs = odd_documents.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    kept = known_language(spark, docs, data_dir("sf0.001")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "2", "6", "8", "9", "None"]
    assert {r.lang for r in kept} == {None}
