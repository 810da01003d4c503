"""Tokenizer vocabularies for tasks: read once on the driver, built once per worker.

Both encoders remember the ids of the pieces between spaces they have seen, because
most of a text repeats them; a piece's ids do not depend on its neighbours. What
they remember is bounded: once full, unseen pieces are encoded every time.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
ID = np.dtype("<u4")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """Results of ``compute`` by argument, at most ``REMEMBERED`` of them."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(self) < REMEMBERED and len(key) < 100:
            self[key] = value
        return value


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def with_added_tokens(content: str, encode: Callable[[str], bytes]) -> Callable[[str], bytes]:
    """``encode`` for the text between the tokenizer file's added tokens, which have
    ids of their own wherever they stand in a text.

    Added tokens that take in white space, match whole words only or are looked up in
    normalised text are left to the tokenizers library, texts and all.
    """
    added = json.loads(content)["added_tokens"]
    if any(token[flag] for token in added for flag in ("lstrip", "rstrip", "single_word", "normalized")):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_str(content)
        return lambda text: np.array(whole.encode(text, add_special_tokens=False).ids, ID).tobytes()
    ids = {token["content"]: np.array([token["id"]], ID).tobytes() for token in added}
    # The longest token wins where several begin.
    split = re.compile("(" + "|".join(map(re.escape, sorted(ids, key=len, reverse=True))) + ")").split

    def encode_all(text: str) -> bytes:
        if not any(token in text for token in ids):
            return encode(text)
        return b"".join(ids[part] if i % 2 else encode(part) for i, part in enumerate(split(text)))

    return encode_all


@lru_cache(maxsize=2)
def byte_level_encoder(content: str) -> Callable[[str], bytes]:
    """Encoder of a byte-level BPE tokenizer file: text to little-endian 32-bit ids.

    Runs on tiktoken, which gives the ids of the tokenizers library several times
    faster where, as in these vocabularies, ids follow the order of the merges.
    """
    import tiktoken

    byte_of = {character: byte for byte, character in byte_characters().items()}
    spec = json.loads(content)
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})
    # A space between two other characters always begins a token; other runs of
    # white space depend on what follows, so such texts are encoded as a whole.
    white_space_run = re.compile(r"\s |\s$| \s|^\s")
    after_space = Remembered(lambda piece: np.array(encoding.encode_ordinary(" " + piece), ID).tobytes())

    def encode(text: str) -> bytes:
        if white_space_run.search(text):
            return np.array(encoding.encode_ordinary(text), ID).tobytes()
        first, *rest = text.split(" ")
        return np.array(encoding.encode_ordinary(first), ID).tobytes() + b"".join(map(after_space.__getitem__, rest))

    return with_added_tokens(content, encode)


@lru_cache(maxsize=2)
def word_encoder(content: str) -> Callable[[str], bytes]:
    """Encoder of a word-level BPE tokenizer file (lower case, white space dropped):
    text to little-endian 32-bit ids, by the model of the tokenizers library.

    Normalising and splitting follow the file; they are done here because they take
    most of the library's time.
    """
    import regex
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(content).model
    splitter = json.loads(content)["pre_tokenizer"]["pretokenizers"][0]
    pattern = regex.compile(splitter["pattern"]["Regex"])
    characters = byte_characters()

    def word_ids(word: str) -> bytes:
        mapped = word.encode().decode("latin-1").translate(characters)
        return np.array([token.id for token in model.tokenize(mapped)], ID).tobytes()

    words = Remembered(word_ids)

    def piece_ids(piece: str) -> bytes:
        # Lower case letter by letter: a capital sigma never becomes a final one.
        lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return b"".join(map(words.__getitem__, pattern.findall(lowered)))

    pieces = Remembered(piece_ids)
    return with_added_tokens(
        content, lambda text: b"".join(map(pieces.__getitem__, text.replace("\n", " ").split(" "))))


def library_ids(content: str, text: str) -> list[int]:
    """Ids by the tokenizers library itself, without tokens that are not in the text."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content).encode(text, add_special_tokens=False).ids
