"""Find runs of words that repeat with a period, by positions that equal text selects alike.

A run is a longest stretch of words in which words ``period`` apart are
equal, with no smaller period, at least three periods and ``MIN_WORDS`` words
long.  Periods up to 8 are found by comparing the words with themselves,
moved by each of them.

For periods between 2^k and 2^(k+1), every stretch of 2^(k-1) places selects
the places where the hash of the next 2^(k-1) words is least.  Equal stretches
select equal places, so in a run they recur after one period.  Each selected
place is paired with the next one that is followed by the same words, at
least a period's worth; their distance proposes a period, and both are
extended as far as the words stay equal.  Places deep inside runs of smaller
periods, where nearly every place is selected, can't belong to a larger one
and are left out.

A task takes the words of many documents at once, short ones first, with a
different number between neighbours that no run can cross.  Its work grows
like n log^2 n, whatever the words.  Longer stretches are compared by 64-bit
hashes.

Edge cases: null and empty texts and texts without words have no runs;
repeated rows and rows without an id are treated like any other; other
columns are left out, whatever their names; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
#: The greatest period that is looked for by comparing all words.
SMALL_PERIOD = 8
#: Bytes of text that a task searches at once, longer texts by themselves.
SLICE_BYTES = 2_000_000
_random = np.random.default_rng(20250311)
_STEPS = _random.integers(1 << 62, 1 << 63, 3, np.uint64) | np.uint64(1)


def _combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for two stretches that follow each other."""
    x = left * _STEPS[0] + right * _STEPS[1]
    x ^= x >> np.uint64(31)
    x *= _STEPS[2]
    return x ^ (x >> np.uint64(29))


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved to the left, filled up with the last one."""
    return np.concatenate((values[by:], np.repeat(values[-1:], min(by, len(values)))))


def _least(values: np.ndarray, places: int, least=np.minimum) -> np.ndarray:
    """The least of each value and the ``places`` - 1 after it; ``places`` is a power of 2."""
    step = 1
    while step < places:
        values = least(values, _ahead(values, step))
        step *= 2
    return values


class WordRuns:
    """The runs of documents, given as one row of numbers for words, a different one after each document.

    Documents are ordered by length, so that what only concerns long ones
    looks at the end of the row alone.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        self.words, self.lengths = words, lengths
        self.starts = np.concatenate(([0], np.cumsum(lengths + 1)))
        #: By k, the hashes of the 2^k words from each place, and the first place that has one.
        self.first, self.hashes = [0], [_combined(words, words)]
        while 1 << len(self.hashes) <= lengths[-1]:
            half = 1 << (len(self.hashes) - 1)
            first = self._first_with(2 * half)
            left = self.hashes[-1][first - self.first[-1]:]
            self.first.append(first)
            self.hashes.append(_combined(left, _ahead(left, half)))

    def _first_with(self, words: int) -> int:
        """Where the documents of at least so many words begin."""
        return int(self.starts[np.searchsorted(self.lengths, words)])

    def _equal(self, k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the 2^k words from each ``a`` equal those from the ``b`` behind it."""
        inside = (a >= self.first[k]) & (b + (1 << k) <= len(self.words))
        equal = np.zeros(len(a), bool)
        hashes = self.hashes[k]
        equal[inside] = hashes[a[inside] - self.first[k]] == hashes[b[inside] - self.first[k]]
        return equal

    def _extended(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """``start, end, period`` of the longest stretches with ``period`` around ``at``."""
        start, end = at.copy(), at.copy()
        for k in reversed(range(len(self.hashes))):
            end += self._equal(k, end, end + period) * (1 << k)
            start -= self._equal(k, start - (1 << k), start - (1 << k) + period) * (1 << k)
        return np.stack((start, end + period, period))

    def _small(self, period: int) -> np.ndarray:
        equal = np.concatenate(([False], self.words[period:] == self.words[:-period], [False]))
        start, end = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2).T
        return np.stack((start, end + period, np.full(len(start), period)))

    def _large(self, k: int, known: np.ndarray) -> Iterator[np.ndarray]:
        """Stretches with periods above 2^k, up to 2^(k+1), given all runs with smaller ones."""
        scale, first = 1 << k, self._first_with(3 * (1 << k) + 3)
        block = self.hashes[k - 1][first - self.first[k - 1]:]
        least = _least(block, scale // 2)
        # A place is selected if it is the least of a stretch that starts there or before.
        selected = block == _least(least[::-1], scale // 2, np.maximum)[::-1]
        reach = np.zeros(len(self.words), np.int64)
        inner = known[:, known[0] + scale < known[1]]
        np.maximum.at(reach, inner[0] + scale, inner[1])
        place = np.arange(first, len(self.words))
        selected &= (np.maximum.accumulate(reach)[first:] < place + 3 * scale) & (place + 2 * scale <= len(self.words))
        at = place[selected]
        of_scale = self.hashes[k]
        for low, high in ((scale, scale + scale // 2), (scale + scale // 2, 2 * scale)):
            following = _combined(of_scale[at - self.first[k]], of_scale[at + high - scale - self.first[k]])
            order = np.lexsort((at, following))
            one, other = order[:-1], order[1:]
            period = at[other] - at[one]
            fits = (following[one] == following[other]) & (period > low) & (period <= high)
            yield self._extended(at[one[fits]], period[fits])

    def find(self) -> np.ndarray:
        """``start, end, period`` of all runs, ordered by start and period."""
        longest = int(self.lengths[-1])
        small = (self._small(period) for period in range(1, min(SMALL_PERIOD, longest) + 1))
        found = self._runs(*small) if longest else np.zeros((3, 0), np.int64)
        k = SMALL_PERIOD.bit_length() - 1
        while 3 * (1 << k) + 3 <= longest:
            found = self._runs(found, *self._large(k, found))
            k += 1
        return found[:, np.lexsort((found[2], found[0]))]

    @staticmethod
    def _runs(*stretches: np.ndarray) -> np.ndarray:
        """Those that are long enough, once each, with the smallest of their periods."""
        found = np.concatenate(stretches, axis=1)
        found = found[:, found[1] - found[0] >= np.maximum(MIN_WORDS, 3 * found[2])]
        found = found[:, np.lexsort(found[::-1])]
        new = np.ones(found.shape[1], bool)
        new[1:] = (found[:2, 1:] != found[:2, :-1]).any(0)
        return found[:, new]


def word_runs(texts: list[list]) -> list[np.ndarray]:
    """For each list of words, ``start, length, period`` of its runs, one per row."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    numbers = {word: i for i, word in enumerate(set().union(*texts))}
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    words = np.fromiter(chain.from_iterable(chain(map(numbers.__getitem__, texts[i]), (len(numbers) + i,)) for i in order),
                        np.uint64, lengths.sum() + len(order))
    rows = WordRuns(words, lengths)
    start, end, period = rows.find()
    text = np.searchsorted(rows.starts, start, "right") - 1
    runs = np.stack((start - rows.starts[text], end - start, period), axis=1)
    bounds = np.searchsorted(text, np.arange(len(order) + 1))
    found = [runs[:0]] * len(texts)
    for i, first, last in zip(order, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        found[i] = runs[first:last]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, with a space between them."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(change) == 0).tolist())
    return b" ".join(words)


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of about ``SLICE_BYTES`` bytes of texts at a time."""
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        data = text.as_py() or b""
        if held and size + len(data) > SLICE_BYTES:
            yield held
            held, size = [], 0
        held.append(data.split())  # at ASCII white space
        size += len(data)
    if held:
        yield held


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``doc_id, n_words, runs, collapsed``.

    ``runs`` holds ``start, length, period`` in words, ordered by start and
    period.  ``collapsed`` is the text with only the first period of each
    run left, its words joined by single spaces.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1)):
                found = word_runs(texts)
                flat = np.concatenate(found)
                bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array([*map(len, texts)], pa.int64()),
                     pa.ListArray.from_arrays(bounds, runs),
                     pa.array(map(_collapsed, texts, found), pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                done += len(texts)

    return rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                   "runs array<struct<start: long, length: long, period: long>>, collapsed string")
