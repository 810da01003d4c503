"""Token ids as flat binary files that training jobs can map into memory.

Each shard of a folder has three files: ``.ids`` holds the token ids of its documents
one after another as unsigned little-endian integers, 16 bits wide if the vocabulary
allows it and 32 otherwise; ``.offsets`` the 64-bit position in the shard where each
document starts, and the shard's length at the end; ``.docs`` the 64-bit document
ids. Shards are in ascending order of document id. A manifest (Parquet, one row per
shard) gives the number of ids before each shard, so a document's place in the whole
corpus is the shard's base plus its offset.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table
from dictforge.llm.tokenizing import ID, tokenizer_file, word_encoder
from dictforge.session import new_run_folder

NO_ID = np.iinfo(np.int64).min  # stands for a null document id in ``.docs``
SHARD_BYTES = 256 << 20  # of text


def _full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of the file system that Spark itself would use for it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                      shards: int | None = None) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and write them to ``folder``,
    which all executors must share. Returns the manifest, also kept in the folder.

    ``docs`` needs ``doc_id`` and ``text``. Unless ``shards`` is given, there is one per
    shuffle partition, and more where they would hold over 256 MB of text. A null or
    empty text is its end token alone. Rows that repeat a document id are all written,
    one after another; null ids come first.
    A task that runs twice writes the same files again under the same names.
    """
    spark = docs.sparkSession
    if not shards:
        size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    location = _full_path(spark, folder)
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(shared.value), np.array([end_id], ID).tobytes()
        files, path = fs.FileSystem.from_uri(location)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        files.create_dir(path, recursive=True)
        name, unfinished = f"{path}/shard-{shard:06d}", f"{path}/.shard-{shard:06d}-{attempt}"
        offsets, doc_ids = [0], []
        with files.open_output_stream(f"{unfinished}.ids") as out:
            for batch in batches:
                doc_ids += batch.column(0).fill_null(NO_ID).to_pylist()
                for text in batch.column(1):
                    ids = np.frombuffer(encode(text.as_py() or "") + end, ID)
                    out.write(ids.astype(width).tobytes())
                    offsets.append(offsets[-1] + len(ids))
        for kind, values, dtype in (("offsets", offsets, "<u8"), ("docs", doc_ids, "<i8")):
            with files.open_output_stream(f"{unfinished}.{kind}") as out:
                out.write(np.array(values, dtype).tobytes())
        for kind in ("ids", "offsets", "docs"):
            files.move(f"{unfinished}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (shard, len(doc_ids), offsets[-1])],
                                         names=["shard", "documents", "tokens"])

    width = id_type(tokenizer)
    # The row number keeps a much repeated id from filling one shard.
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                          F.monotonically_increasing_id().alias("row")) \
        .repartitionByRange(shards, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    written = ordered.select("doc_id", "text").mapInArrow(write, "shard long, documents long, tokens long")
    written.write.parquet(f"{folder}/manifest")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    return spark.read.schema(written.schema).parquet(f"{folder}/manifest") \
        .withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def id_type(tokenizer: str) -> str:
    """The narrowest unsigned type that holds every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def read_token_files(manifest: DataFrame, folder: str, width: str, read_tokens: int = 4 << 20) -> DataFrame:
    """One row per document in the files: doc_id, start (ids of all documents before
    it), n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers). Local files
    are mapped into memory, others read in ranges of whole documents, ``read_tokens`` long unless one document is longer."""
    location = _full_path(manifest.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(location)

        def opened(shard: int, kind: str) -> pa.NativeFile:
            name = f"{path}/shard-{shard:06d}.{kind}"
            return pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)

        for row in (row for batch in batches for row in batch.to_pylist()):
            offsets = np.frombuffer(opened(row["shard"], "offsets").read_buffer(), "<u8").astype(np.int64)
            doc_ids, ids = np.frombuffer(opened(row["shard"], "docs").read_buffer(), "<i8"), opened(row["shard"], "ids")
            first = 0
            while first < len(doc_ids):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + read_tokens, "right")) - 1)
                places, own = offsets[first:last + 1], doc_ids[first:last]
                tokens = np.frombuffer(ids.read_buffer(int(places[-1] - places[0]) * np.dtype(width).itemsize), width)
                crc = [zlib.crc32(tokens[a:b].astype(ID)) for a, b in zip(places - places[0], places[1:] - places[0])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(places[:-1] + row["base"]),
                     pa.array(np.diff(places)), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
                first = last

    shards = max(1, manifest.count())
    return manifest.repartition(shards).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back from there."""
    tokenizer, folder = tokenizer_file("word_bpe_49k.json"), new_run_folder(spark, "token-files")
    manifest = write_token_files(corpus_table(spark, sf_dir, "documents"), folder, tokenizer)
    return read_token_files(manifest, folder, id_type(tokenizer))
