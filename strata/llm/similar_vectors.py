"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length 1, so that a cosine bound is a distance bound,
epsilon.  They are sorted by the cells of a grid of width epsilon over their
leading principal dimensions and cut into blocks of bounded size.  Intervals
of the sorted sequence are joined recursively: a pair of intervals whose
bounding boxes are more than epsilon apart holds no link and is skipped,
any other is divided, down to pairs of blocks.  A task then computes all
cosines between two blocks in double precision.  It returns no pairs, only
each vector's number of links and links enough to connect what belongs
together, so a dense cluster costs products but no rows.

Equal vectors are compared once and counted as often as they occur.

Edge cases: a vector that is null, empty or zero, or holds a null or
non-finite component, links with nothing and is its own component; vectors
of different lengths don't link; rows that repeat an id are vectors of their
own; a row without an id links but never names a component; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.graph import linked_components
from strata.session import materialize

#: Vectors in a block at most; two blocks and their products must fit in a task.
BLOCK_ROWS = 2048
#: Bytes of vectors in a group of blocks that a task reads at once.
GROUP_BYTES = 32_000_000
#: Principal dimensions of the grid.
GRID_DIMENSIONS = 6
#: Children of an interval.
FAN_OUT = 8

_FAR = np.iinfo(np.int64).max


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each different usable vector once: ``unit`` (scaled to length 1), ``first`` id, ``copies`` and its ``node`` number."""
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf))) & F.exists(
        "vector", lambda x: x != 0)
    same = vectors.where(usable).groupBy("vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Divided by the largest component first, so that squares neither overflow nor vanish.
    near_one = F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs)))
    scaled = same.withColumn("near_one", near_one)
    length = F.sqrt(F.aggregate("near_one", F.lit(0.0), lambda total, x: total + x * x))
    return materialize(scaled.withColumn("length", length).select(
        "vector", "first", "copies", F.transform("near_one", lambda x: x / F.col("length")).alias("unit"),
        F.monotonically_increasing_id().alias("node")))


def _blocks(nodes: DataFrame, epsilon: float) -> DataFrame:
    """The vectors in grid order, in blocks: ``seq, low, high`` (its bounding box), ``size`` and ``content``."""
    count, width = nodes.agg(F.count(F.lit(1)), F.max(F.size("unit"))).first()
    padded = nodes.select("node", "copies", F.size("unit").alias("width"), F.concat(
        "unit", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("unit"))).alias("unit"))
    points = padded.withColumn("point", array_to_vector("unit"))
    k = min(GRID_DIMENSIONS, width)
    placed = PCA(k=k, inputCol="point", outputCol="main").fit(points).transform(points).withColumn(
        "main", vector_to_array("main"))
    cells = F.transform("main", lambda x: F.floor(x / epsilon))
    partitions = math.ceil(count / (4 * BLOCK_ROWS))
    ordered = placed.select(cells.alias("cells"), "node", "copies", "width", "unit", "main").repartitionByRange(
        partitions, "cells", "node").sortWithinPartitions("cells", "node").drop("cells")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            while batch.num_rows:
                room = BLOCK_ROWS - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == BLOCK_ROWS:
                    yield _packed(held)
                    held = []
        if held:
            yield _packed(held)

    blocks = materialize(ordered.mapInArrow(
        cut, "low array<double>, high array<double>, nodes binary, copies binary, widths binary, units binary").select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
        "low", "high", F.struct("nodes", "copies", "widths", "units").alias("content")))
    # A block's number is its place in its partition plus the blocks of the partitions before.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start")).select(
        "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    return materialize(blocks.join(parts, "part").select((F.col("place") + F.col("shift")).alias("seq"), "low", "high",
                                                         "content"))


def _column(batches: list[pa.RecordBatch], at: int, kind: str) -> np.ndarray:
    parts = [b.column(at) for b in batches]
    return np.concatenate([(p.flatten() if pa.types.is_list(p.type) else p).to_numpy() for p in parts]).astype(kind)


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for a block of rows ``node, copies, width, unit, main``."""
    rows = sum(b.num_rows for b in batches)
    main = _column(batches, 4, "f8").reshape(rows, -1)
    packed = [_column(batches, at, kind).tobytes() for at, kind in enumerate(("i8", "i8", "i8", "f8"))]
    doubles = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays(
        [pa.array([main.min(axis=0)], doubles), pa.array([main.max(axis=0)], doubles),
         *(pa.array([p], pa.binary()) for p in packed)], ["low", "high", "nodes", "copies", "widths", "units"])


def _near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """``(a, b)``, a <= b: the pairs of blocks that can hold vectors within ``epsilon``, found from the top down."""
    boxes = [blocks.select("seq", "low", "high")]
    n = boxes[0].count()
    dims = len(boxes[0].first()["low"])
    while n > 1:
        outer = boxes[-1].groupBy(F.floor(F.col("seq") / FAN_OUT).alias("seq")).agg(
            F.array(*[F.min(F.col("low")[i]) for i in range(dims)]).alias("low"),
            F.array(*[F.max(F.col("high")[i]) for i in range(dims)]).alias("high"))
        boxes.append(materialize(outer))
        n = math.ceil(n / FAN_OUT)
    pairs = boxes.pop().select(F.col("seq").alias("a"), F.col("seq").alias("b"))
    while boxes:
        inner = boxes.pop().withColumn("outer", F.floor(F.col("seq") / FAN_OUT))
        left = inner.select(F.col("outer").alias("a"), F.col("seq").alias("a_seq"), F.struct("low", "high").alias("a_box"))
        right = inner.select(F.col("outer").alias("b"), F.col("seq").alias("b_seq"), F.struct("low", "high").alias("b_box"))
        gaps = F.zip_with(F.arrays_zip("a_box.low", "a_box.high"), F.arrays_zip("b_box.low", "b_box.high"),
                          lambda x, y: F.greatest(x["low"] - y["high"], y["low"] - x["high"], F.lit(0.0)))
        apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        pairs = materialize(pairs.join(left, "a").join(right, "b").where(
            (F.col("a_seq") <= F.col("b_seq")) & (apart <= epsilon ** 2 + 1e-9)).select(
            F.col("a_seq").alias("a"), F.col("b_seq").alias("b")))
    return pairs


def connect(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of the numbers ``left`` (rows) and ``right`` (columns) that each can reach over links."""
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], _FAR).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right[None, :], _FAR).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compared(a: dict, b: dict, same: bool, cosine: float) -> tuple[np.ndarray, ...]:
    """``node, low, links`` for the vectors of two blocks that have links between them."""
    nodes, copies, widths = ([np.frombuffer(x[k], "i8") for x in (a, b)] for k in ("nodes", "copies", "widths"))
    units = [np.frombuffer(x["units"], "f8").reshape(len(n), -1) for x, n in zip((a, b), nodes, strict=True)]
    linked = units[0] @ units[1].T >= cosine
    linked &= widths[0][:, None] == widths[1][None, :]
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    linked = linked[rows][:, columns]
    left, right = nodes[0][rows], nodes[1][columns]
    low_left, low_right = connect(linked, left, right) if len(left) else (left, right)
    counts = linked @ copies[1][columns]
    if same:
        return left, np.minimum(low_left, low_right), counts
    return (np.concatenate((left, right)), np.concatenate((low_left, low_right)),
            np.concatenate((counts, copies[0][rows] @ linked)))


def _links(blocks: DataFrame, pairs: DataFrame, cosine: float) -> DataFrame:
    """``(node, low, links)``: per vector and pair of blocks, how many vectors it links with and the smallest it reaches."""
    # Turned so that each block is first in about half of its pairs; every block is paired with itself.
    turned = (F.col("a") + F.col("b")) % 2 == 1
    partners = pairs.select(F.when(turned, F.col("b")).otherwise(F.col("a")).alias("seq"),
                            F.when(turned, F.col("a")).otherwise(F.col("b")).alias("b")).groupBy("seq").agg(
        F.collect_list("b").alias("partners"))
    count, largest = blocks.agg(F.count(F.lit(1)), F.max(F.length("content.units"))).first()
    spread = math.ceil(math.sqrt(2 * blocks.sparkSession.sparkContext.defaultParallelism))
    groups = max(math.ceil(count * largest / GROUP_BYTES), min(count, spread))
    held = materialize(blocks.join(partners, "seq").select("seq", "partners", "content").repartition(groups))
    # Every group of blocks meets every other one where it is read, so no block is written once for each of its pairs.
    left = held.select(F.col("seq").alias("a"), "partners", F.col("content").alias("left"))
    right = held.select(F.col("seq").alias("b"), F.col("content").alias("right"))
    both = left.join(right.hint("shuffle_replicate_nl"), F.expr("array_contains(partners, b)")).select("a", "b", "left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                a, b, left, right = (column[at].as_py() for column in batch.columns)
                found = _compared(left, right, a == b, cosine)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["node", "low", "links"])

    return both.mapInArrow(compare, "node long, low long, links long")


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    cosine: float = 0.9) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``cosine``; ``component_id`` is the smallest id reachable over links.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    nodes = distinct_vectors(rows)
    named = nodes.select("vector", F.lit(0).cast("long").alias("n_links"), F.col("first").alias("component_id"))
    if not nodes.isEmpty():
        epsilon = math.sqrt(2 - 2 * cosine)
        blocks = _blocks(nodes, epsilon)
        links = materialize(_links(blocks, _near_blocks(blocks, epsilon), cosine))
        counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        found = nodes.join(counts, "node", "left").join(linked_components(links, "node", "low"), "node", "left").select(
            "vector", "first", F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        names = found.groupBy("component").agg(F.min("first").alias("component_id"))
        named = materialize(found.join(names, "component").select("vector", "n_links", "component_id", F.lit(True).alias("usable")))
    else:
        named = named.withColumn("usable", F.lit(True))
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
