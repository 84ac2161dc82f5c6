"""Mix documents so that each source contributes its target number of words.

Word counts are summed per source; every source gets a target from its
weight, and the rate target / size says how often its documents are
repeated.  A document appears floor(rate) times, plus once more with a
probability equal to the fraction, decided by a seeded hash of its id.  The
decision needs no order and no communication, so reruns agree and one
source may hold most of the rows.

Edge cases: a null or empty text has size 0; null is a source of its own,
ordered last; rows with equal ids get equal decisions; a source without
words has target 0 and its documents are taken zero times; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text_columns import word_count
from strata.session import materialize

#: A table of rates is sent to every task only below this measured size.
BROADCAST_BYTES = 4 << 20


def _weighted_sources(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sizes`` with the weight of each source: the given weights, repeating over the sources in code point order.

    The sources are sorted over all tasks; a source's number is its place in
    its partition plus the rows of the partitions before.
    """
    placed = materialize(sizes.orderBy(F.col("source").asc_nulls_last()).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start")).select(
        "part", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    number = F.col("place") - F.col("start") + F.col("earlier")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    return placed.join(parts, "part").select("source", "source_size", weight.alias("weight"))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``(source, source_size, target)``: targets in proportion to the weights, together ``share`` of all sizes.

    ``sizes`` has one row per source.  No target exceeds ``most`` times its
    source's size; what is cut off there is shared out again by weight until
    no source is above.  Each round sums over the sources and raises the
    words per weight; rounds end when no further source reaches its limit.
    """
    if share > most:
        raise ValueError("the sources cannot give more than their limits together")
    sources = materialize(_weighted_sources(sizes, weights))
    limit, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        at_limit = limit <= weight * F.lit(per_weight)
        n, fixed, free = sources.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, weight))).first()
        if n == full or not free:
            break
        full, per_weight = n, max(per_weight, (share * total - (fixed or 0.0)) / free)
    return sources.select("source", "source_size", F.least(limit, weight * F.lit(per_weight)).alias("target"))


def mix_decisions(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  share: float = 1.5, most: float = 2.0, weights: Sequence[float] = (5, 2, 1),
                  seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    ``keep`` names columns of ``docs`` to carry along in a struct ``row``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       *([F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")] if keep else []))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, share, most, weights))
    held = targets.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    if held <= BROADCAST_BYTES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # 53 bits of the hash as a number from 0 to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    joined = rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "size", "source_size", "target", copies.alias("copies"), *(["row"] if keep else []))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    decided = mix_decisions(docs, keep=docs.columns, **options)
    return decided.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
