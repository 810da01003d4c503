from __future__ import annotations

import zlib

import numpy as np

from dictforge.llm.token_files import id_type, read_token_files, write_token_files
from dictforge.llm.tokenizing import tokenizer_file, word_encoder
from dictforge.session import new_run_folder


def test_files_hold_every_document_in_order(spark, odd_documents):
    tokenizer, folder = tokenizer_file("word_bpe_49k.json"), new_run_folder(spark, "tests")
    rows = read_token_files(write_token_files(odd_documents, folder, tokenizer, shards=4), folder, id_type(tokenizer)).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd_documents.collect()), key=lambda x: (x is not None, x))
    position, encode = 0, word_encoder(tokenizer)
    expected = {(r.doc_id, zlib.crc32(encode(r.text or "") + np.uint32(1).tobytes())) for r in odd_documents.collect()}
    for r in rows:
        assert r.start == position
        assert (r.doc_id, r.ids_crc32) in expected
        position += r.n_tokens


def test_ranges_of_a_shard_give_the_same_documents(spark, odd_documents):
    tokenizer, folder = tokenizer_file("word_bpe_49k.json"), new_run_folder(spark, "tests")
    manifest = write_token_files(odd_documents, folder, tokenizer, shards=1)
    whole = read_token_files(manifest, folder, id_type(tokenizer)).collect()
    read = read_token_files(manifest, folder, id_type(tokenizer), read_tokens=50).collect()
    assert sorted(map(str, read)) == sorted(map(str, whole)) and len(read) == 11


def test_no_documents(spark, no_documents):
    tokenizer, folder = tokenizer_file("word_bpe_49k.json"), new_run_folder(spark, "tests")
    assert read_token_files(write_token_files(no_documents, folder, tokenizer), folder, "<u2").count() == 0
