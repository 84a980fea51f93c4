"""Preparing a corpus for training, from raw documents to token ids.

Every stage takes the session, the documents that the stage before it kept and
the folder of the stored tables, and returns documents again; the last one
returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.llm import byte_bpe, mixing, near_duplicates, personal, repetition
from clickfit.llm.batches import documents
from clickfit.session import new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat themselves, are full of marks or have few words."""
    return repetition.keep_good(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return near_duplicates.keep_one(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_length(personal.mask_personal(docs, personal.learn_field(docs)))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that sources have their shares of the words."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    return byte_bpe.encode_decode(docs, ranks).select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents),
    ("near duplicates", unlike_documents),
    ("personal data", without_personal_data),
    ("mixing sources", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to the shared folder and read again."""
    docs, folder = documents(spark, base_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
