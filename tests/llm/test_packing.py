from __future__ import annotations

import json
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dictforge.llm.packing import complete_bins, fewest_bins, fillings, pack_documents
from dictforge.llm.tokenizing import byte_level_encoder, library_ids, tokenizer_file, word_encoder


@pytest.mark.parametrize("seed", range(5))
def test_patterns_hold_every_piece_in_few_bins(seed):
    lengths = np.minimum(100, np.random.default_rng(seed).lognormal(3.3, 1, 2_000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=101)
    patterns = complete_bins(counts, 100)
    held = np.zeros(101, dtype=int)
    for times, pattern in patterns:
        assert sum(pattern) <= 100
        np.add.at(held, list(pattern), times)
    assert (held == counts).all()
    assert sum(times for times, _ in patterns) <= fewest_bins(counts, 100) + 2


def test_small_cases_are_optimal():
    def bins(items):
        return sum(t for t, _ in complete_bins(np.bincount(items, minlength=11), 10))

    def brute(items, rooms=()):
        if not items:
            return len(rooms)
        first, rest = items[0], items[1:]
        options = [brute(rest, (*rooms[:i], r - first, *rooms[i + 1:])) for i, r in enumerate(rooms) if r >= first]
        return min([*options, brute(rest, (*rooms, 10 - first))])

    for seed in range(25):
        items = [int(x) for x in np.random.default_rng(seed).integers(1, 10, 7)]
        assert bins(items) == brute(items)


def test_room_is_filled_by_any_combination_of_lengths():
    lengths = [924, 900, 899, 75, 65, 60, 50, 49, 30, 20]
    assert sum(times for times, _ in complete_bins(np.bincount(lengths, minlength=1025), 1024)) == 3


def test_fillings_are_all_undominated_ones():
    def replaceable(pieces, room, left_out):
        subsets = [s for n in range(len(pieces) + 1) for s in combinations(pieces, n)]
        return any(sum(s) < x <= sum(s) + room - sum(pieces) or x == sum(s) and len(s) > 1
                   for x in left_out for s in subsets)

    for seed in range(40):
        items = sorted((int(x) for x in np.random.default_rng(seed).integers(1, 30, 8)), reverse=True)
        expected = {s for n in range(9) for s in combinations(items, n)
                    if sum(s) <= 40 and not replaceable(s, 40, (Counter(items) - Counter(s)))}
        found = [f for f in fillings(40, np.bincount(items, minlength=41)) if f is not None]
        assert len(found) == len(set(found)) and set(found) == expected


def test_encoders_give_the_ids_of_the_library():
    texts = ["", " ", "a  b", " lead", "trail ", "it's   we'll\n\n x", "ΑΣ ΟΔΟΣ Σ", "é é İI ß", "a b c \x1c d",
             "<|endoftext|> x", "12345 6.7", "\U0001F600\U0001F600 ok", "tab\there \t and\r\nthere", "x" * 500, "e ́x"]
    for name, encoder in (("byte_bpe_50k.json", byte_level_encoder), ("word_bpe_49k.json", word_encoder)):
        content = tokenizer_file(name)
        for text in texts * 2:
            assert np.frombuffer(encoder(content)(text), "<u4").tolist() == library_ids(content, text), repr(text)


def test_added_tokens_in_a_text_keep_their_ids():
    # Made-up texts that hold the tokenizers' own markers.
    texts = ["x <|endoftext|> y", "<|endoftext|>", "a<|endoftext|><|endoftext|>  b ", "a  <|startoftext|>b\n<|endoftext|>\n",
             "<|ENDOFTEXT|> <|endoftext|", "it<|endoftext|>'s e<|endoftext|>\u0301", "<|<|endoftext|>|>"]
    for name, encoder, length in (("byte_bpe_50k.json", byte_level_encoder, 4), ("word_bpe_49k.json", word_encoder, 3)):
        content = tokenizer_file(name)
        assert len(encoder(content)(texts[0])) == 4 * length
        spec = json.loads(content)
        spec["added_tokens"][-1] |= {"lstrip": True, "rstrip": True}
        for file in (content, json.dumps(spec)):
            for text in texts:
                assert np.frombuffer(encoder(file)(text), "<u4").tolist() == library_ids(file, text), repr(text)


def test_every_document_can_be_read_back(spark, odd_documents):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    rows = pack_documents(odd_documents, tokenizer, capacity=128).collect()
    encode = byte_level_encoder(tokenizer)
    expected = []
    for row in odd_documents.collect():
        ids = np.append(np.frombuffer(encode(row.text or ""), "<u4"), np.uint32(2)).astype("<u4")
        cut = len(ids) % 128 or 128
        pieces = [ids[:cut], *(ids[i:i + 128] for i in range(cut, len(ids), 128))]
        starts = np.cumsum([0, *map(len, pieces)])
        expected += [(row.doc_id, i, int(starts[i]), len(p), zlib.crc32(p.tobytes())) for i, p in enumerate(pieces)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in rows)
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128


def test_no_documents(no_documents):
    assert pack_documents(no_documents, tokenizer_file("byte_bpe_50k.json")).count() == 0
