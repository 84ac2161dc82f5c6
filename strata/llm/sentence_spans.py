"""Remove passages that repeat across a corpus, sentence by sentence.

Every run of ``run`` consecutive sentences is hashed, and all runs of the
corpus are joined on their hashes.  A first pass shuffles nothing but one hash
of each run to find those that recur; only they are joined.  The first place of a run, by document
id and position, stays; sentences covered by any later place are removed.
Runs overlap, so a repeated passage of any length is removed whole, while a
single short sentence that happens to recur stays.

A sentence ends after ``.``, ``!`` or ``?`` and white space, or at a line
feed.  Long ones are cut where a word hashes lowest among its neighbours, so
that a passage without full stops is cut alike wherever it begins; 7 words
of such parts count as one sentence.  Any 50 words of a sentence hold a run
of three that doesn't depend on what is around them.  Sentences and parts are
compared without white space at their ends.  A text with less than a run is
one run.

Edge cases: null, empty and blank texts have nothing to compare and stay;
repeated rows are repeats like any others, and of rows with equal ids and
texts all or none are kept; a row without an id comes first; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.recurring import RecurringHashes
from strata.llm.shingles import word_hashes
from strata.llm.text_columns import ASCII_SPACE, whole
from strata.session import materialize

#: So many words of a cut sentence count as one sentence.
UNIT = 7
#: Of so many neighbouring words, the one that hashes lowest begins a part.
WINDOW = 6
#: No part begins or ends nearer than this to an end of its sentence, so that shorter sentences stay whole.
EDGE = 8
#: Bytes of text that a task cuts at once.
SLICE_BYTES = 2_000_000

_random = np.random.default_rng(50)
_STEPS = [int(x) | 1 for x in _random.integers(1 << 62, 1 << 63, 2, np.uint64)]
_BYTES = _random.integers(1, 1 << 63, (2, 256), np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(ASCII_SPACE.encode()))
_IS_STOP = np.isin(np.arange(256), list(b".!?"))


@dataclass
class Parts:
    """The sentences, or parts of long ones, of several texts in a row."""

    #: Where each begins and ends in ``data``, without white space around it.
    first: np.ndarray
    last: np.ndarray
    #: How much each counts; a sentence counts ``UNIT``.
    weight: np.ndarray
    #: The number of parts before each text, with the total as last.
    bounds: np.ndarray
    data: np.ndarray
    #: Where each text begins in ``data``.
    begins: np.ndarray


def cut(texts: list[bytes]) -> Parts:
    """Cut ``texts`` into sentences and parts of long sentences."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
    hashes, words = word_hashes(texts)
    if not len(hashes):
        none = np.zeros(0, np.int64)
        return Parts(none, none, none, words, data, begins)
    space = _IS_SPACE[data]
    first = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    last = np.flatnonzero(~space[:-1] & space[1:]) + 1
    lines = np.cumsum(data == 10)
    sentence = np.ones(len(first) + 1, bool)
    sentence[1:-1] = _IS_STOP[data[last[:-1] - 1]] | (lines[first[1:]] > lines[last[:-1] - 1])
    sentence[words] = True
    starts = np.flatnonzero(sentence)
    place, own = np.arange(len(first)), np.cumsum(sentence[:-1]) - 1
    inner = (place - starts[own] >= EDGE) & (starts[own + 1] - place >= EDGE)
    new = sentence.copy()
    if inner.any():
        # The greatest minimum of the windows around a word is its own hash if it is the least of one of them.
        least = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).min(axis=1)
        around = np.lib.stride_tricks.sliding_window_view(np.pad(least, WINDOW - 1), WINDOW).max(axis=1)
        new[:-1] |= inner & (hashes == around)
    at = np.flatnonzero(new)
    weight = np.where(sentence[at[:-1]] & sentence[at[1:]], UNIT, np.diff(at))
    return Parts(first[at[:-1]], last[at[1:] - 1], weight, np.searchsorted(at, words), data, begins)


def _hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray, step: int) -> np.ndarray:
    """A hash of ``values[first:last]`` for each pair, wherever it begins."""

    def powers(base: int) -> np.ndarray:
        factors = np.full(len(values) + 1, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(step)[:-1], dtype=np.uint64)))
    found = (sums[last] - sums[first]) * powers(pow(step, -1, 1 << 64))[first]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(_STEPS[0])
    return found ^ (found >> np.uint64(29))


def runs(parts: Parts, run: int) -> tuple[np.ndarray, ...]:
    """``text, at, upto, h1, h2``: the parts ``at`` to ``upto`` (exclusive) of each run, and two hashes of them."""
    total = np.concatenate(([0], np.cumsum(parts.weight)))
    first = np.arange(len(parts.weight))
    text = np.repeat(np.arange(len(parts.bounds) - 1), np.diff(parts.bounds))
    upto, end = np.searchsorted(total, total[:-1] + run * UNIT), parts.bounds[text + 1]
    begin = parts.bounds[text]
    held = (upto <= end) | (first == begin)
    first, upto, begin, text = first[held], np.minimum(upto, end)[held], begin[held], text[held]
    keys = [_hashes(_hashes(own[parts.data], parts.first, parts.last, step), first, upto, step).view(np.int64)
            for own, step in zip(_BYTES, _STEPS, strict=True)]
    return text, first - begin, upto - begin, *keys


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in slices of bounded size, each with the number of texts before it."""
    held, size, before = [], 0, 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield before, held
            before, held, size = before + len(held), [], 0
    if held:
        yield before, held


def _without(texts: list[bytes], spans: list[list[dict] | None]) -> Iterator[tuple[int, int, list[int], str]]:
    """``n_sentences, n_removed, removed, kept_text`` for each text that loses the parts in its ``spans``."""
    parts = cut(texts)
    for k, (text, lost) in enumerate(zip(texts, spans, strict=True)):
        a, b = parts.bounds[k:k + 2]
        if not lost:
            yield max(int(b - a), int(text != b"")), 0, [], text.decode()
            continue
        starts = [0, *(parts.first[a + 1:b] - parts.begins[k]).tolist(), len(text)]
        removed = sorted({at for span in lost for at in range(span["at"], span["upto"])})
        gone = set(removed)
        kept = b"".join(text[starts[i]:starts[i + 1]] for i in range(b - a) if i not in gone)
        yield int(b - a), len(removed), removed, kept.decode()


def drop_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``n_sentences``, ``n_removed``, ``removed`` (their positions), ``kept_text``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       whole(F.col(text)).cast("binary").alias("content"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(runs(cut(texts), run)[3])], ["h1"])

    recurring = RecurringHashes(rows.select("content").mapInArrow(hashes, "h1 long"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, texts in _slices(batch.column(2)):
                found = runs(cut(texts), run)
                held = recurring.may_recur(found[3])
                owner, at, upto, h1, h2 = (column[held] for column in found)
                owner = pa.array(owner + before)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(at.astype(np.int32)),
                     pa.array(upto.astype(np.int32)), pa.array(h1), pa.array(h2)],
                    ["doc_id", "text_hash", "at", "upto", "h1", "h2"])

    found = materialize(rows.mapInArrow(find, f"doc_id {id_type}, text_hash long, at int, upto int, h1 long, h2 long"))
    place = F.struct("doc_id", "text_hash", "at")
    # Written out, so that a run of very many documents can be split over several tasks in the join.
    repeated = materialize(found.groupBy("h1", "h2").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1"))
    later = found.join(repeated, ["h1", "h2"]).where(place != F.col("first"))
    covered = later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "upto")).alias("spans"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text"))
    lost = rows.join(covered.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"), "spans"), same, "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, texts in _slices(batch.column(1)):
                own = batch.slice(before, len(texts))
                columns = zip(*_without(texts, own.column(2).to_pylist()), strict=True)
                kinds = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.string()
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), *(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True))],
                    ["doc_id", "n_sentences", "n_removed", "removed", "kept_text"])

    return lost.select("doc_id", "content", "spans").mapInArrow(
        remove, f"doc_id {id_type}, n_sentences long, n_removed long, removed array<int>, kept_text string")
