"""Remove lines that many documents share.

Each line of at least ``min_chars`` characters is reduced to two 64-bit
hashes of its normalised form.  Lines found in at least ``min_docs``
documents are dropped everywhere but in the document with the greatest id,
and the remaining lines are put together again by position.  Only hashes
and positions are shuffled to find the lines; distinct documents are
counted per (line, document) first, so a line that every document has is
counted in many tasks.

Edge cases: a null or empty text is one empty line; rows with equal ids
count as one document; a row without an id counts for no line and loses
none; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text_columns import ASCII_SPACE, ascii_lower, hashed, whole
from strata.session import materialize


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_docs: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines`` before, ``n_dropped`` and ``kept_text``."""
    # Rows are told apart by id and text, so that rows with one id and other texts keep their own positions.
    split = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.split(whole(F.col(text)), "\n", -1).alias("lines"))
    key = F.btrim("line", F.lit(ASCII_SPACE))
    found = materialize(
        split.where(F.col("doc_id").isNotNull()).select("doc_id", "text_hash", F.posexplode("lines").alias("at", "line"))
        .select("doc_id", "text_hash", "at", key.alias("key")).where(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "at", *hashed(ascii_lower(F.col("key")))))
    # Written out, so that a line of very many documents can be split over several tasks in the join.
    shared = materialize(found.groupBy("h1", "h2").agg(
        F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last")).where(F.col("docs") >= min_docs))
    dropped = found.join(shared, ["h1", "h2"]).where(F.col("doc_id") < F.col("last")).groupBy(
        "doc_id", "text_hash").agg(F.collect_set("at").alias("dropped"))
    rows = split.join(dropped, ["doc_id", "text_hash"], "left")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(places, "dropped"), lambda at: F.get("lines", at))
    return rows.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept_text"))
