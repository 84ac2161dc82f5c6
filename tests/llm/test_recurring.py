"""Hashes that recur are never held back, others mostly are."""

import numpy as np
import pyarrow as pa

from strata.llm import recurring


def test_every_recurring_hash_passes_and_few_others(spark):
    hashes = np.random.default_rng(7).integers(-1 << 63, (1 << 63) - 1, 90_000)
    rows = spark.createDataFrame(pa.table({"h": np.concatenate([hashes, hashes[:70_000]])}))
    may = recurring.RecurringHashes(rows).may_recur(hashes)
    assert may[:70_000].all() and may[70_000:].mean() < 1 / 8


def test_bits_leave_the_tasks_packed():
    page = recurring.packed(pa.table({"word": [recurring.PAGE_WORDS * 3 + 5, recurring.PAGE_WORDS * 3], "bits": [7, -1]}))
    bits = np.frombuffer(page["bits"][0].as_py(), np.int64)
    assert page["page"].to_pylist() == [3] and bits[[0, 5]].tolist() == [-1, 7] and np.count_nonzero(bits) == 2
