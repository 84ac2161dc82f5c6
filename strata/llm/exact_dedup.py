"""Exact deduplication with keyed streaming state.

Every document's digest runs through a stream that keeps one state entry
per digest and never lets it expire: the stable identifier of the document
that stays, the locator of its content (file and row), and how many
documents had the digest.  The state lives in RocksDB on the executors'
disks and in the stream's checkpoint in the shared folder; later, the state
itself is read as a table.  Where a digest was hit more than once, the full
bytes of each document are compared with those at the retained locator, so
two texts that merely share a digest are not taken for equal.

The aggregation combines rows before the shuffle, so a text that a third of
all documents have reaches its state entry as one row per task.

Edge cases: null counts as empty, and empty texts are equal; texts are
equal when they are after replacing every run of ASCII white space by one
space; of equal texts the smallest id stays, one without an id only where
no copy has one, and of rows that repeat an id the first by file and row;
an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_columns import single_spaced
from strata.session import checkpoint_dir

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition of the state reserves some megabytes of disk before it holds a row.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_digest(text: Column) -> Column:
    """SHA-256 of a normalised text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(text, 256)


def _work_dir(spark: SparkSession, given: str | None) -> str:
    root = given or checkpoint_dir(spark)
    if not root:
        raise ValueError("name a shared folder: set spark.checkpoint.dir or pass work_dir")
    return f"{root.rstrip('/')}/exact-dedup-{uuid.uuid4()}"


def _located(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with ``locator``, the file and row of each document; derived tables are written once to have one."""
    try:
        meta = docs.metadataColumn("_metadata")
        return docs.select("*", F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row")).alias("locator"))
    except AnalysisException:
        docs.write.parquet(f"{folder}/content")
        return _located(docs.sparkSession.read.parquet(f"{folder}/content"), folder)


def _retained(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the digests below ``folder`` through the keyed state and return it: ``digest, first, copies``."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    digests = spark.read.parquet(f"{folder}/digests")
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        state = spark.readStream.schema(digests.schema).parquet(f"{folder}/digests").groupBy("digest").agg(
            F.min("entry").alias("first"), F.count(F.lit(1)).alias("copies"))
        state.writeStream.format("noop").outputMode("update").option(
            "checkpointLocation", f"{folder}/state").trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    held = spark.read.format("statestore").load(f"{folder}/state")
    names = held.schema["value"].dataType.names
    return held.select(F.col("key.digest").alias("digest"), F.col("value")[names[0]].alias("first"),
                       F.col("value")[names[1]].alias("copies"))


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", work_dir: str | None = None,
                 digest=text_digest) -> DataFrame:
    """One row per document: ``doc_id, locator, digest, keep_id, group_size, kept``.

    ``work_dir`` is a folder that driver and executors share, by default the
    session's checkpoint folder; a new folder below it holds the state.
    """
    spark = docs.sparkSession
    folder = _work_dir(spark, work_dir)
    rows = _located(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), folder)
    entry = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator").alias("entry")
    rows.select(digest(single_spaced(F.col("text"))).alias("digest"), entry).write.parquet(f"{folder}/digests")
    seen = spark.read.parquet(f"{folder}/digests").join(_retained(spark, folder), "digest")
    seen.write.parquet(f"{folder}/groups")
    seen = spark.read.parquet(f"{folder}/groups")
    other = _different_bytes(rows, seen)
    other.write.parquet(f"{folder}/other")
    other = spark.read.parquet(f"{folder}/other")
    if not other.isEmpty():
        seen = _regrouped(seen, other)
    return seen.select("entry.doc_id", "entry.locator", "digest", F.col("first.doc_id").alias("keep_id"),
                       F.col("copies").alias("group_size"), (F.col("entry") == F.col("first")).alias("kept"))


def _different_bytes(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """The documents whose bytes differ from those at their digest's locator: ``digest, entry, text``."""
    hits = seen.where("copies > 1").select("digest", "entry", F.col("entry.locator").alias("locator"),
                                           (F.col("entry") == F.col("first")).alias("is_first"))
    texts = rows.select("locator", "text").join(hits, "locator").select(
        "digest", "entry", "is_first", single_spaced(F.col("text")).alias("text"))
    first = texts.where("is_first").select("digest", F.col("text").alias("first_text"))
    return texts.where("not is_first").join(first, "digest").where(F.col("text") != F.col("first_text")).select(
        "digest", "entry", "text")


def _regrouped(seen: DataFrame, other: DataFrame) -> DataFrame:
    """``seen`` with the documents of ``other`` in groups by their texts and taken off their digests' groups."""
    groups = other.groupBy("digest", "text").agg(F.min("entry").alias("own_first"), F.count(F.lit(1)).alias("own_copies"))
    own = other.join(groups, ["digest", "text"]).select("entry", "own_first", "own_copies")
    fewer = other.groupBy("digest").agg(F.count(F.lit(1)).alias("gone"))
    return seen.join(own, "entry", "left").join(fewer, "digest", "left").select(
        "digest", "entry", F.coalesce("own_first", "first").alias("first"),
        F.coalesce("own_copies", F.col("copies") - F.coalesce("gone", F.lit(0))).alias("copies"))


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without the copies: one row of each group of equal texts.  Columns may have any names."""
    folder = _work_dir(docs.sparkSession, options.get("work_dir"))
    rows = _located(docs.select(F.struct("*").alias("row")), folder)
    texts = rows.select(F.col("row")[doc_id].alias("doc_id"), F.col("row")[text].alias("text"))
    kept = exact_copies(texts, **options).where("kept").select("locator")
    return rows.join(kept, "locator", "left_semi").select("row.*")
