from __future__ import annotations

import random

import numpy as np
import pytest

from dictforge.llm.sentence_pieces import decode_pieces, encode_pieces, model_file, piece_model


@pytest.fixture(scope="module")
def content() -> bytes:
    return model_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(content):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content)


def made_up_texts(pieces: list[str]) -> list[str]:
    """Texts of random tokens, letters, white space and characters of any script."""
    pick, texts = random.Random(3), ["", " ", "\n", "▁", "a" * 5_000, " " * 100, "<s> </s> <0x0A> ²a", "é́\0"]
    for _ in range(3_000):
        texts += ["".join(pick.choices(pieces, k=pick.randint(0, 6))),
                  "".join(pick.choices("etaoinsrhl", k=pick.randint(0, 60))),
                  "".join(pick.choices(" \n\tab  ▁.", k=pick.randint(0, 40))),
                  "".join(chr(pick.choice((pick.randint(1, 0x2FFF), pick.randint(0x10000, 0x1FFFF)))) for _ in range(12))]
    return texts


def test_ids_and_texts_equal_those_of_the_library(content, library):
    model = piece_model(content)
    for text in made_up_texts(model.pieces):
        ids = model.encode(text)
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert model.decode(ids) == library.decode(expected), text


def test_any_ids_decode_as_in_the_library(content, library):
    model, pick = piece_model(content), random.Random(4)
    for _ in range(5_000):
        ids = [pick.randrange(pick.choice((300, 32_000))) for _ in range(pick.randint(0, 8))]
        assert model.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_odd_documents_come_back(spark, odd_documents, content):
    encoded = encode_pieces(odd_documents.withColumn("decoded", odd_documents.score), content)
    rows = decode_pieces(encoded, content).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.decoded == (r.text or "") and r.doc == "doc" for r in rows)
    assert {len(r.ids) for r in rows if not r.text} == {8}


def test_no_documents(spark, no_documents, content):
    assert decode_pieces(encode_pieces(no_documents, content), content).count() == 0
