from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np

from dictforge.llm.sharding import hilbert_index, hilbert_shards, write_shards
from dictforge.session import new_run_folder


def test_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(product(range(8), repeat=3)))
    at = hilbert_index(cells, 3)
    assert sorted(at) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(at)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_shards_are_even_and_slots_gapless(spark, odd_documents):
    docs = odd_documents.select("doc_id", "lang", "source", "n_chars")
    for shards in (4, 16):
        rows = hilbert_shards(docs, ["lang", "source", "n_chars"], shards).collect()
        assert len(rows) == 11
        sizes = Counter(r.shard for r in rows)
        assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
        for shard, size in sizes.items():
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_shards_cover_small_boxes(spark):
    docs = spark.range(20_000).selectExpr("id", "id % 40 as a", "cast(id / 40 as int) % 50 as b")
    rows = hilbert_shards(docs, ["a", "b"], 16).groupBy("shard").agg({"a": "min", "b": "min"}) \
        .join(hilbert_shards(docs, ["a", "b"], 16).groupBy("shard").agg({"a": "max", "b": "max"}), "shard").collect()
    share = [(r["max(a)"] - r["min(a)"] + 1) / 40 * (r["max(b)"] - r["min(b)"] + 1) / 50 for r in rows]
    assert sum(share) / len(share) < 0.15


def test_a_shard_holds_few_sources_even_with_a_blank_one(spark):
    docs = spark.range(20_000).selectExpr(
        "id", "if(id = 7, '', concat('https://www.example.org/', id % 20)) as source", "element_at(array('en', 'en', 'fr', 'de'), int(id / 20) % 4 + 1) as lang",
        "xxhash64(id) % 1000 as size")
    per_shard = hilbert_shards(docs, ["lang", "source", "size"], 16).groupBy("shard").agg({"source": "approx_count_distinct"}).collect()
    assert len(per_shard) == 16 and sum(r[1] for r in per_shard) / 16 <= 10


def test_writing_keeps_every_row(spark, odd_documents):
    folder = new_run_folder(spark, "tests")
    write_shards(odd_documents.withColumn("slot", odd_documents.score), ["lang", "source", "n_chars"], 3, folder)
    written = spark.read.parquet(folder).select(odd_documents.columns)
    assert written.exceptAll(odd_documents).count() == odd_documents.exceptAll(written).count() == 0


def test_no_rows(no_documents):
    assert hilbert_shards(no_documents.select("doc_id", "source"), ["source"], 4).count() == 0
