"""A filter of bounded size for hashes that occur more than once in a corpus.

It tells which rows can have a partner before anything but their hashes is
shuffled.  Like a Bloom filter with one hash it may let others through, more
of them the fuller it is, but never holds a partner back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

#: Log2 of the greatest number of bits: 64 MB.
MOST_BITS = 29
#: Words of 64 bits that are sent together.
PAGE_WORDS = 1 << 16


def packed(words: pa.Table) -> pa.Table:
    """One row, ``page, bits``, for the rows ``word, bits`` of a page."""
    at, page = words["word"].to_numpy(), np.zeros(PAGE_WORDS, np.int64)
    page[at % PAGE_WORDS] = words["bits"].to_numpy()
    return pa.table({"page": [int(at[0]) // PAGE_WORDS], "bits": pa.array([page.tobytes()], pa.binary())})


class RecurringHashes:
    """Bits for the hashes that recur, sent to every task."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column of 64-bit hashes."""
        name = hashes.columns[0]
        recurring = materialize(hashes.groupBy(name).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(name))
        #: 16 bits for each hash leave one in sixteen others through.
        self.log2 = min(MOST_BITS, max(10, (16 * recurring.count()).bit_length()))
        word = F.shiftrightunsigned(name, 64 - self.log2 + 6)
        words = recurring.groupBy(word.alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, CAST({name} & 63 AS INT))")).alias("bits"))
        bits = np.zeros(1 << (self.log2 - 6), np.uint64)
        # Packed by the tasks and fetched part by part, so that the driver holds little more than the bits themselves.
        pages = materialize(words.groupBy(F.expr(f"word div {PAGE_WORDS}").alias("page")).applyInArrow(
            packed, "page long, bits binary"))
        for page, found in pages.toLocalIterator():
            own = bits[page * PAGE_WORDS:(page + 1) * PAGE_WORDS]
            own[:] = np.frombuffer(found, np.uint64)[:len(own)]
        self.bits = hashes.sparkSession.sparkContext.broadcast(bits)

    def may_recur(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of the 64-bit ``hashes`` may be one that recurs."""
        hashes = hashes.view(np.uint64)
        words = self.bits.value[hashes >> np.uint64(64 - self.log2 + 6)]
        return (words >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
