"""Encoding with SentencePiece BPE models, and decoding.

Merging pairs until none is left gives every prefix of a text exactly one last token,
so a text needs no merging at all: an automaton finds the tokens that end at each
character, and of these the one is right that stays apart from the last token of the
prefix before it. A table of last tokens then gives the ids from back to front.

Whether two tokens stay apart follows from the merges that made them. At any time, the
symbols on both sides of their border must not be a pair that merges earlier than
either of them is merged into its own token.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table
from dictforge.llm.tokenizing import ID, REMEMBERED, Remembered

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # piece types of the model format

codecs.register_error("each byte", lambda error: ("�", error.start + 1))


def model_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a model file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class _Pairs(dict):
    """Whether two tokens stay apart, by ``left * number of pieces + right``."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, pair: int) -> bool:
        value = self.model.stay_apart(*divmod(pair, len(self.model.pieces)))
        if len(self) < 4 * REMEMBERED:
            self[pair] = value
        return value


class PieceModel:
    """A BPE model with byte fallback and without text normalisation."""

    def __init__(self, content: bytes):
        import ahocorasick
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(content)
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or {p.type for p in model.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only BPE models with byte fallback, plain text and no user-defined pieces are supported")
        self.pieces = [p.piece for p in model.pieces]
        self.first_id, self.last_id = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if {c for piece in self.ids for c in piece} - self.ids.keys():
            raise ValueError("a character of a piece is not itself a piece")
        # The time of the merge that makes a piece: lower is earlier; characters come first.
        self.time = [-p.score if len(p.piece) > 1 else float("-inf") for p in model.pieces]
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) > 1:
                halves = self._last_merge(piece)
                if halves is None:  # merging never makes this piece
                    continue
                self.halves[i] = halves
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.apart = _Pairs(self)
        self.parts = re.compile(self._part_pattern(), re.DOTALL).findall
        self.part_ids = Remembered(self._part_ids)

        surfaces = [p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        for i, p in enumerate(model.pieces):
            if p.type == CONTROL:
                surfaces[i] = b""
            elif p.type == UNKNOWN:
                surfaces[i] = model.trainer_spec.unk_surface.encode()
            elif p.type == BYTE:
                surfaces[i] = bytes([int(p.piece[1:-1], 16)])
        self.surfaces = surfaces
        self.control = {i for i, p in enumerate(model.pieces) if p.type == CONTROL}

    def _part_pattern(self) -> str:
        """Pattern of the parts of a text that no token reaches across: words with the
        spaces before them, and what stands between words."""
        longer = [piece for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in longer):
            return ".+"
        if any(re.search(f"[{LATIN}][^{LATIN}]", piece) for piece in longer):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return f"{SPACE}*[^{SPACE}{LATIN}]*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+"

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``piece`` when it is merged from characters."""
        parts = list(piece)
        while len(parts) > 2:
            pairs = [(self.time[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not pairs:
                return None
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return self.ids[parts[0]], self.ids[parts[1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` are the tokens of their joint text.

        Goes back in time from the finished tokens, undoing the later merge first. Of
        merges of the same time, the one further left is earlier.
        """
        left_merged = right_merged = float("inf")
        while True:
            joint = self.ids.get(self.pieces[left] + self.pieces[right])
            if joint is not None and self.time[joint] < left_merged and self.time[joint] <= right_merged:
                return False
            if left in self.halves and (right not in self.halves or self.time[left] > self.time[right]):
                left_merged, left = self.time[left], self.halves[left][1]
            elif right in self.halves:
                right_merged, right = self.time[right], self.halves[right][0]
            else:
                return True

    def _part_ids(self, part: str) -> bytes:
        last = [0] * (len(part) + 1)  # 0: no token ends here, the character is unknown
        apart, size = self.apart, len(self.pieces)
        for end, (token, length) in self.automaton.iter(part):
            end += 1
            if not last[end]:
                before = last[end - length]
                if not before or apart[before * size + token]:
                    last[end] = token
        out, at = [], len(part)
        while at:
            if last[at]:
                out.append(last[at])
                at -= len(self.pieces[last[at]])
            else:
                at -= 1
                out += [self.bytes[b] for b in reversed(part[at].encode())]
        return np.array(out[::-1], ID).tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text between the begin and the end id."""
        parts = self.parts(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([np.array([self.first_id], ID).tobytes(), *map(self.part_ids.__getitem__, parts),
                         np.array([self.last_id], ID).tobytes()])

    def decode(self, ids: bytes) -> str:
        """The text of any ids: without control tokens, the space before the text and,
        where bytes don't make up characters, with a replacement character for each."""
        numbers = np.frombuffer(ids, ID).tolist()
        text = b"".join(map(self.surfaces.__getitem__, numbers)).decode("utf-8", "each byte")
        first = next((i for i in numbers if i not in self.control), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


@lru_cache(maxsize=2)
def piece_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _with_column(df: DataFrame, source: str, target: str, data_type: str, content: bytes, convert: str) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(content)
    arrow_type = {"binary": pa.binary(), "string": pa.string()}[data_type]
    others = [c for c in df.columns if c != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = getattr(piece_model(shared.value), convert)
        for batch in batches:
            values = pa.array([function(v.as_py()) for v in batch.column(batch.num_columns - 1)], arrow_type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], names=[*others, target])

    empty = F.lit("" if data_type == "binary" else b"")
    wanted = df.select(*[F.col(f"`{c}`") for c in others],
                       F.coalesce(F.col(f"`{source}`"), empty).alias("_value"))
    schema = df.select(*[F.col(f"`{c}`") for c in others]).schema.add(target, data_type)
    return wanted.mapInArrow(run, schema)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``: the tokens of the whole ``text`` as little-endian 32-bit
    integers between the begin and the end id. A null text counts as empty and has
    these two alone. A column of that name is replaced."""
    return _with_column(docs, "text", "ids", "binary", model, "encode")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the text of its ``ids``; null ids give an empty text.
    A column of that name is replaced."""
    return _with_column(encoded, "ids", "decoded", "string", model, "decode")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and digests of the tokens of every document, and of the text they stand for."""
    model = model_file("piece_bpe_32k.model")
    encoded = encode_pieces(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    return decode_pieces(encoded.select("doc_id", "ids"), model).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
