"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct word shingles.  Every permutation
of the shingle hashes gives two sketch values, the least and the greatest,
so that half as many permutations are evaluated as values are used, and the
two together estimate similarity with less variance than two minima.  Three
values make a band; documents that agree in one of 32 bands are candidates.
Of pairs exactly at the threshold of 0.75, one in 40 million agrees in none.

Candidates are confirmed on their full sets.  The documents of a band's
bucket are cut into blocks of bounded size, and a task compares two blocks
at a time; it returns no pairs, only links enough to connect what belongs
together.  Blocks that hold the same documents in several bands are compared
once.  A bucket of thousands of near copies thus becomes many equal tasks.

Equal texts are sketched as one document and need no links.

Edge cases: a text with fewer words than a shingle is one shingle; null and
empty texts and texts without words have an empty set and are linked with
nothing, each its own component; repeated rows belong to one component; a
row without an id belongs to its component but never names it; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shingles import shingle_sets
from strata.llm.text_columns import hashed, whole
from strata.operators.graph import linked_components
from strata.session import materialize

BANDS, ROWS = 32, 3
#: A block holds about this many shingles and documents at most; both bound a task's memory, not what is compared.
BLOCK_SHINGLES, BLOCK_DOCS = 200_000, 1_000
#: Bytes of text that a task turns into shingles at once.
SLICE_BYTES = 2_000_000
#: Ids of candidates are sent to every task only below this measured count.
BROADCAST_ROWS = 200_000

_random = np.random.default_rng(75)
#: Odd factors: multiplying by one permutes the 64-bit numbers.
_PERMUTATIONS = _random.integers(1 << 62, 1 << 63, BANDS * ROWS // 2, np.uint64) | np.uint64(1)
_BAND_FACTORS = _random.integers(1 << 62, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band, from the least and greatest value under each permutation."""
    least = np.full(len(_PERMUTATIONS), np.iinfo(np.uint64).max)
    greatest = np.zeros(len(_PERMUTATIONS), np.uint64)
    for start in range(0, len(shingles), 4096):
        values = shingles[None, start:start + 4096] * _PERMUTATIONS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
        np.maximum(greatest, values.max(axis=1), out=greatest)
    sketch = np.concatenate((least, greatest)).reshape(ROWS, BANDS).T
    sketch = (sketch ^ (sketch >> np.uint64(31))) * _BAND_FACTORS
    return (sketch ^ (sketch >> np.uint64(33))).sum(axis=1, dtype=np.uint64).view(np.int64)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, computed over slices of bounded size."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield from shingle_sets(held, words)
            held, size = [], 0
    yield from shingle_sets(held, words)


def sketches(texts: DataFrame, words: int = 5) -> DataFrame:
    """``texts`` with ``n_shingles`` and ``bands`` in place of its last column, ``text``."""
    kept = texts.columns[:-1]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for shingles in _sets(batch.column(len(kept)), words):
                sizes.append(len(shingles))
                keys.append(band_keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                [*kept, "n_shingles", "bands"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema[:-1])
    return texts.mapInArrow(sketch, f"{types}, n_shingles long, bands array<long>")


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A square boolean array: which sets share at least ``percent`` percent of their union."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1  # what only one set has is in no intersection
    column, owners = np.unique(column[shared], return_inverse=True)[1], owners[shared]
    common = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        first, last = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owners[first:last], column[first:last] - start] = 1
        common += (has @ has.T).astype(np.int64)
    np.fill_diagonal(common, sizes)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a square link array, the first row it can reach."""
    lowest = np.arange(len(linked))
    while True:
        new = np.where(linked, lowest[None, :], len(linked)).min(axis=1)
        new = np.minimum(new, lowest)[np.minimum(new, lowest)]
        if (new == lowest).all():
            return lowest
        lowest = new


def _block_pairs(texts: DataFrame) -> DataFrame:
    """``(pair, node)``: the documents of every two blocks, or of one, that share a bucket."""
    entries = texts.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = materialize(entries.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles")).where("docs > 1").select(
        "bucket", F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")))
    blocks = materialize(entries.join(buckets, "bucket").groupBy(
        "bucket", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")).agg(
        F.sort_array(F.collect_list("node")).alias("nodes")))
    many = blocks.where("blocks > 1")
    # A few very long documents may all fall into one of their bucket's blocks.
    lone = many.groupBy("bucket").agg(F.count(F.lit(1)).alias("filled"), F.any_value("nodes").alias("nodes")).where("filled = 1")
    alone = blocks.where("blocks = 1").select("nodes").union(lone.select("nodes"))
    other = many.select("bucket", F.col("block").alias("next"), F.col("nodes").alias("more"))
    together = many.join(other, "bucket").where("next > block").select(
        F.sort_array(F.concat("nodes", "more")).alias("nodes"))
    pairs = alone.union(together).where(F.size("nodes") > 1).distinct()
    return pairs.withColumn("pair", F.monotonically_increasing_id()).select("pair", F.explode("nodes").alias("node"))


def _candidate_sets(docs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``(node, shingles)`` for the documents among ``nodes``, from their whole texts."""
    wanted = materialize(texts.join(nodes, "node").select("node", "h1", "h2", F.col("first").alias("doc_id")))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    same = (docs.h1 == wanted.h1) & (docs.h2 == wanted.h2) & docs.doc_id.eqNullSafe(wanted.doc_id)
    found = docs.join(wanted, same).select("node", "text")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles.tobytes() for shingles in _sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    return found.mapInArrow(shingle, "node long, shingles binary")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, low)``: links that connect the documents of each block pair as their similar pairs do."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("node").sort_values("node")
        nodes = block["node"].to_numpy()
        low = nodes[lowest_reachable(similar_pairs([np.frombuffer(s, np.uint64) for s in block["shingles"]], percent))]
        return pd.DataFrame({"node": nodes, "low": low})[nodes != low]

    return pairs.join(sets, "node").groupBy("pair").applyInPandas(compare, "node long, low long")


def _decided(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """One row per document: ``doc_id, h1, h2, n_shingles, component_id, stays``; h1 and h2 are hashes of the text."""
    if percent < 75:
        raise ValueError("the bands find pairs from 75 percent on")
    docs = docs.select(F.col(doc_id).alias("doc_id"), *hashed(whole(F.col(text))), F.col(text).alias("text"))
    rows = materialize(sketches(docs, words))
    texts = materialize(rows.where("n_shingles > 0").groupBy("h1", "h2").agg(
        F.min("doc_id").alias("first"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("bands").alias("bands")).select("*", F.monotonically_increasing_id().alias("node")))
    pairs = materialize(_block_pairs(texts))
    sets = materialize(_candidate_sets(docs, texts, pairs.select("node").distinct(), words))
    components = linked_components(_links(pairs, sets, percent), "node", "low")
    place = F.struct(F.col("first").isNull().alias("unnamed"), "first", "node")
    grouped = texts.select("h1", "h2", "first", "node").join(components, "node", "left").select(
        "h1", "h2", "first", place.alias("place"), F.coalesce("component", "node").alias("component"))
    best = grouped.groupBy("component").agg(F.min("place").alias("best"))
    named = materialize(grouped.join(best, "component").select(
        "h1", "h2", "first", F.col("best.first").alias("component_id"), (F.col("place") == F.col("best")).alias("best")))
    found = rows.select("doc_id", "n_shingles", "h1", "h2").join(named, ["h1", "h2"], "left")
    filled = F.col("n_shingles") > 0
    return found.select(
        "doc_id", "h1", "h2", "n_shingles", F.when(filled, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (~filled | (F.col("best") & F.col("doc_id").eqNullSafe(F.col("first")))).alias("stays"))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links between
    documents that share at least ``percent`` percent of their shingles.
    The bands are laid out for thresholds of 75 and above.
    """
    return _decided(docs, doc_id, text, words, percent).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                        percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component, the text with the smallest id.

    Rows that are equal in id and text stay or go together.  Columns may have any names.
    """
    gone = _decided(docs, doc_id, text, words, percent).where("not stays").select(
        F.col("doc_id").alias("gone_id"), F.col("h1").alias("gone_1"), F.col("h2").alias("gone_2")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    first, second = hashed(whole(F.col("row")[text]))
    return rows.join(materialize(gone), F.col("row")[doc_id].eqNullSafe(F.col("gone_id")) & (first == F.col("gone_1")) & (
        second == F.col("gone_2")), "left_anti").select("row.*")
