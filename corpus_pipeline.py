"""From raw documents to the token ids of a training mix, stage by stage.

``run`` applies the stages in order.  Each stage's result is written as
Parquet to a new folder below the session's checkpoint folder, which driver
and executors share, and read again by the next, so that a lost executor
costs no more than part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, exact_dedup, near_copies, quality, source_mix
from strata.session import checkpoint_dir
from strata.sources.tables import read_input


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.good_documents(docs, read_input(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gives its share of words."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers, and a digest of what they decode to."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), decoded="decoded")
    return encoded.select("doc_id", "lang", "source", "ids", byte_bpe.n_tokens().alias("n_tokens"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    root = checkpoint_dir(spark)
    if not root:
        raise ValueError("name a shared folder in spark.checkpoint.dir")
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
