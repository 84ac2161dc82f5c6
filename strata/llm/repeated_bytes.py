"""Remove byte strings that an earlier document has too, by induced suffix sorting over shards.

Every string of ``length`` bytes has an anchor: the place in it whose next 8
bytes hash lowest.  Equal strings have equal anchors, so the pieces of text
around anchors can be dealt to shards by the anchor's bytes, and every shard
finds its matches alone.  Spark's shuffle files are the queues on disk that
hold the pieces; no shard needs more than its own in memory, and their
number grows with the corpus.

A shard first sorts the suffixes that begin at anchors and notes how long
the common prefix of each two neighbours is.  The order of the suffixes
that begin one byte earlier follows from it, without comparing them: by
their first byte, then by the rank of the rest; their common prefix is one
longer than the shortest between the two in the former order.  This
induction goes on to the left for as long as a match can still reach the
wanted length.  Pieces whose anchor only one document has are not sorted.

Pieces and texts are compressed before they are shuffled, with a dictionary
trained on a few of the texts.  A shard's part of a task's pieces gets smaller
as the corpus grows; with the dictionary it still compresses well.

Edge cases: null counts as empty; texts shorter than ``length`` lose nothing;
rows with equal ids are no earlier than each other; a row without an id
loses nothing and is no reason for others to lose anything; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text_columns import whole
from strata.session import materialize

#: Bytes of an anchor.
ANCHOR = 8
#: Bytes of text that a task cuts into pieces at once.
SLICE_BYTES = 2_000_000
#: Bytes of text for each shard; its pieces are about three times as long together.
SHARD_BYTES = 4_000_000

#: Texts, characters of each, and bytes for the dictionary that helps compression; results don't depend on it.
SAMPLE_TEXTS, SAMPLE_CHARS, DICTIONARY_BYTES = 2000, 4000, 112_640

_MIX, _DEAL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64((1 << 24) - 1)
#: What a shard gets of each piece; ``docs`` are stored as steps from one to the next, which take less room.
_FIELDS = {"docs": "i8", "texts": "u4", "starts": "u4", "lefts": "u1", "sizes": "u2", "content": "u1"}


def _shared_dictionary(docs: DataFrame, text: str) -> bytes:
    """What many texts have in common, for compression; empty where the texts are too few to tell."""
    sample = docs.select(F.substring(text, 1, SAMPLE_CHARS)).limit(SAMPLE_TEXTS).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row[0].encode() for row in sample if row[0]], k=200, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _packer(dictionary: bytes, level: int):
    return zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress


def _unpacker(dictionary: bytes):
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress


def _eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as one number."""
    return np.lib.stride_tricks.sliding_window_view(data, ANCHOR).copy().view("<u8").ravel()


def _pieces(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``first, last, anchor``: each run of places whose strings of ``length`` bytes have the same anchor.

    ``ends`` is where the text of each place ends.
    """
    hashes = _eights(data) * _MIX
    hashes ^= hashes >> np.uint64(29)
    # The place in the low bits makes the first of equal hashes the least.
    lowest = (hashes * _DEAL & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if width > span:
        lowest = np.minimum(lowest[:span - width], lowest[width - span:])
    anchor = (lowest & _PLACE).astype(np.int64)
    place = np.arange(len(anchor))
    inside = place + length <= ends[:len(anchor)]
    place, anchor, owner = place[inside], anchor[inside], ends[:len(inside)][inside]
    if not len(place):
        return place, place, place
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
    first = np.flatnonzero(new)
    return place[first], place[np.concatenate((first[1:], [len(place)])) - 1], anchor[first]


def _dealt(texts: list[tuple[int, int, int, bytes]], shards: int, length: int, pack_content) -> pa.RecordBatch:
    """One row for each shard that gets pieces of ``texts`` (document, hash, place in it, bytes), compressed by field."""
    data = np.frombuffer(b"".join(t[3] for t in texts), np.uint8)
    lengths = np.array([len(t[3]) for t in texts])
    stops = np.cumsum(lengths)
    first, last, anchor = _pieces(data, np.repeat(stops, lengths), length) if len(data) >= length else (np.zeros(0, int),) * 3
    text = np.searchsorted(stops, first, "right")
    shard = ((_eights(data)[anchor] * _DEAL >> np.uint64(33)) % np.uint64(shards)).astype(np.int64) if len(first) else first
    order = np.argsort(shard, kind="stable")
    first, last, anchor, text, shard = (x[order] for x in (first, last, anchor, text, shard))
    sizes = last - first + length
    before = np.concatenate(([0], np.cumsum(sizes)))
    content = data[np.arange(before[-1]) + np.repeat(first - before[:-1], sizes)] if len(first) else data[:0]
    docs, hashes, places = (np.array([t[i] for t in texts])[text] for i in range(3))
    values = {"docs": docs, "texts": hashes, "starts": places + first - (stops - lengths)[text], "lefts": anchor - first,
              "sizes": sizes, "content": content}
    cuts = np.concatenate(([0], np.flatnonzero(shard[1:] != shard[:-1]) + 1, [len(shard)])) if len(shard) else np.zeros(1, int)
    pack = zstandard.ZstdCompressor(level=6).compress
    packed = []
    for name, kind in _FIELDS.items():
        at = before[cuts] if name == "content" else cuts
        parts = [values[name][a:b].astype(kind) for a, b in zip(at[:-1], at[1:], strict=True)]
        if name == "docs":
            parts = [np.diff(part, prepend=0) for part in parts]
        packed.append(pa.array([(pack_content if name == "content" else pack)(part.tobytes()) for part in parts], pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(shard[cuts[:-1]], pa.int64()), *packed], ["shard", *_FIELDS])


def _lowest_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first + 1:last + 1]`` for each pair, first < last."""
    tables, span = [values], 1
    widest = int((last - first).max()) if len(first) else 0
    while 2 * span <= widest:
        tables.append(np.minimum(tables[-1][:-span], tables[-1][span:]))
        span *= 2
    found = np.zeros(len(first), values.dtype)
    level = np.frexp((last - first).astype(float))[1] - 1
    for k, table in enumerate(tables):
        at = np.flatnonzero(level == k)
        found[at] = np.minimum(table[first[at] + 1], table[last[at] + 1 - (1 << k)])
    return found


def _anchored(content: np.ndarray, anchor: np.ndarray, right: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``anchor`` and the common prefix of each with the one before, up to ``right`` bytes."""
    columns = np.arange(-(-length // 8) * 8)
    rows = np.where(columns[None, :] < right[:, None],
                    content[np.minimum(anchor[:, None] + columns[None, :], len(content) - 1)], 0).astype(np.uint8)
    order = np.lexsort(rows.view(">u8").T[::-1])
    rows, right = rows[order], right[order]
    differ = np.concatenate((rows[1:] != rows[:-1], np.ones((len(rows) - 1, 1), bool)), axis=1).argmax(axis=1)
    return order, np.concatenate(([0], np.minimum(differ, np.minimum(right[1:], right[:-1]))))


def repeated_starts(docs: np.ndarray, lefts: np.ndarray, sizes: np.ndarray, content: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """``piece, place``: where strings of ``length`` bytes begin that a piece of a smaller document has as well."""
    anchor = np.cumsum(sizes) - sizes + lefts
    _, group = np.unique(_eights(content)[anchor], return_inverse=True)
    low, high = np.full(group.max() + 1, np.iinfo(np.int64).max), np.full(group.max() + 1, np.iinfo(np.int64).min)
    np.minimum.at(low, group, docs)
    np.maximum.at(high, group, docs)
    piece = np.flatnonzero((low < high)[group])
    found = [(piece[:0], piece[:0])]
    if not len(piece):
        return found[0]
    order, common = _anchored(content, anchor[piece], (sizes - lefts)[piece], length)
    piece = piece[order]
    for back in range(length - ANCHOR + 1):
        # Runs of equal strings; all but those of the smallest document are repeats.
        runs = np.flatnonzero(common < length)
        smallest = np.repeat(np.minimum.reduceat(docs[piece], runs), np.diff(runs, append=len(piece)))
        repeats = piece[docs[piece] > smallest]
        found.append((repeats, lefts[repeats] - back))
        # A match grows by one byte a step, so that it must be this long by now; what is left alone is dropped.
        block = np.cumsum(common < ANCHOR + back)
        able = (lefts[piece] > back) & (np.bincount(block)[block] > 1)
        at = np.flatnonzero(able)
        if len(at) < 2:
            break
        key = block[at] * 256 + content[anchor[piece[at]] - back - 1]
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        same = np.flatnonzero(key[1:] == key[:-1])
        new = np.zeros(len(at), common.dtype)
        new[same + 1] = 1 + _lowest_between(common, at[same], at[same + 1])
        piece, common = piece[at], new
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _spans(shard: pd.DataFrame, length: int, dictionary: bytes) -> pd.DataFrame:
    """``doc_id, text_hash, first, last``: the bytes that documents lose by the matches of one shard."""
    unpack = zstandard.ZstdDecompressor().decompress
    unpack_content = _unpacker(dictionary)
    steps, *fields, content = ([np.frombuffer((unpack_content if name == "content" else unpack)(part), kind) for part in shard[name]]
                               for name, kind in _FIELDS.items())
    docs = np.concatenate([np.cumsum(part) for part in steps])
    texts, starts, lefts, sizes = (np.concatenate(field).astype(np.int64) for field in fields)
    piece, place = repeated_starts(docs, lefts, sizes, np.concatenate(content), length)
    doc, text, start = docs[piece], texts[piece], starts[piece] + place
    order = np.lexsort((start, text, doc))
    doc, text, start = doc[order], text[order], start[order]
    new = np.ones(len(start), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (start[1:] > start[:-1] + length)
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(start)]))[:len(first)] - 1
    return pd.DataFrame({"doc_id": doc[first], "text_hash": text[first], "first": start[first], "last": start[last] + length})


def drop_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes that are left.

    A byte goes if a string of ``length`` bytes that covers it also begins in
    a document with a smaller id.  All strings are those of the input.
    """
    # Tells rows with equal ids apart.
    hashed = F.xxhash64(whole(F.col(text))).bitwiseAND(F.lit(0xFFFFFFFF))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), hashed.alias("text_hash"),
                       whole(F.col(text)).cast("binary").alias("content"))
    total = rows.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    dictionary = _shared_dictionary(docs, text)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, pack = [], 0, _packer(dictionary, 6)
        for batch in batches:
            for doc, text_hash, content in zip(*(column for column in batch.columns), strict=True):
                doc, text_hash, content = doc.as_py(), text_hash.as_py(), content.as_py()
                # Long texts are dealt in parts that overlap, so that every string is whole in one of them.
                for start in range(0, max(1, len(content) - length + 1), SLICE_BYTES):
                    held.append((doc, text_hash, start, content[start:start + SLICE_BYTES + length - 1]))
                    size += len(held[-1][3])
                    if size >= SLICE_BYTES:
                        yield _dealt(held, shards, length, pack)
                        held, size = [], 0
        if held:
            yield _dealt(held, shards, length, pack)

    fields = ", ".join(f"{name} binary" for name in _FIELDS)
    pieces = rows.where("doc_id is not null").mapInArrow(deal, f"shard long, {fields}")
    spans = pieces.groupBy("shard").applyInPandas(
        lambda shard: _spans(shard, length, dictionary), "doc_id long, text_hash long, first long, last long")
    lost = materialize(spans.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _packer(dictionary, 3)
        for batch in batches:
            packed = pa.array([pack(content.as_py()) for content in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], batch.schema.names)

    packed = rows.mapInArrow(pack_texts, rows.schema)
    cut = packed.join(lost, ["doc_id", "text_hash"], "left").select("doc_id", "content", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = _unpacker(dictionary)
        for batch in batches:
            out = []
            for doc, content, spans in zip(*(column for column in batch.columns), strict=True):
                content, kept, end, n_spans = unpack(content.as_py()), [], 0, 0
                for span in spans.as_py() or ():
                    if span["first"] > end or not n_spans:
                        kept.append(content[end:span["first"]])
                        n_spans += 1
                    end = max(end, span["last"])
                kept = b"".join([*kept, content[end:]])
                out.append((doc.as_py(), len(content), len(content) - len(kept), n_spans, kept))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*out, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]) if out else pa.RecordBatch.from_arrays(
                [pa.array([], kind) for kind in [pa.int64()] * 4 + [pa.binary()]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
