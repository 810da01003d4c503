"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns the packed pieces. Every stage's result is written
and read again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.llm.decontamination import remove_contaminated
from dictforge.llm.language import identify_languages, learn_languages
from dictforge.llm.line_dedup import remove_boilerplate
from dictforge.llm.near_duplicates import keep_one_of_each
from dictforge.llm.packing import pack_documents
from dictforge.llm.storage import corpus_table, stored
from dictforge.llm.tokenizing import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language; fill in the language where it is missing
    and can be told."""
    found = identify_languages(docs, learn_languages(docs)).where("lang_pred is distinct from 'und'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share, and correct the length."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
