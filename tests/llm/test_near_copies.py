"""Near-copy detection against all pairs of documents compared directly."""

import re

import numpy as np
import pytest

from strata.llm import jobs, near_copies
from strata.llm.shingles import shingle_sets
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string"


def word_shingles(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def components(rows, percent=75):
    """``{(doc_id, n_shingles, component_id): count}`` by comparing every pair of different texts."""
    sets = [word_shingles(text) for _, text in rows]
    named = {}
    ids = [[named.setdefault(s, len(named)) for s in one] for one in sets]
    has = np.zeros((len(rows), len(named)), np.float32)
    for i, own in enumerate(ids):
        has[i, own] = 1
    common, size = has @ has.T, has.sum(axis=1)
    linked = (100 * common >= percent * (size[:, None] + size[None, :] - common)) & (size > 0)[:, None]
    np.fill_diagonal(linked, True)
    low = near_copies.lowest_reachable(linked)
    first = {}
    for (doc_id, _), component in zip(rows, low, strict=True):
        if doc_id is not None:
            first[component] = min(doc_id, first.get(component, doc_id))
    return sorted((doc_id, len(s), first.get(c)) for (doc_id, _), s, c in zip(rows, sets, low, strict=True))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_finds_what_comparing_all_pairs_finds(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.near_copies_job(spark, data_dir(folder)).collect()
    assert sorted(tuple(r)[:3] for r in found) == components([tuple(r) for r in rows])
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCS", 7)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i % 50] + [f"x{i}"] + base[i % 50 + 1:])) for i in range(40)]
    rows += [(100 + i, " ".join([*base[:30], *(f"y{i}.{k}" for k in range(30))])) for i in range(30)]
    found = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r)[:3] for r in found) == components(rows)


def test_two_long_copies_are_compared_wherever_their_blocks_fall(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 100)
    rows = [(2 * i + k, " ".join([*(f"w{i}.{n}" for n in range(60)), f"x{k}"])) for i in range(40) for k in range(2)]
    found = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r)[:3] for r in found) == components(rows)


def test_odd_rows(spark):
    rows = [(5, "a b c"), (3, "A  b\nC"), (4, "a b c d"), (7, None), (8, ""), (9, " \n"), (2, "a b c"), (2, "a b c"),
            (1, "word " * 20000), (6, "word " * 30000)]
    found = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r)[:3] for r in found) == components(rows)
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_row_without_id_never_names_a_component(spark):
    found = near_copies.near_copies(spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "c")], SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, True), (0, 4, False), (4, 4, True)]


def test_shingle_sets_count_like_plain_python():
    texts = ["", "one", "One two\x0bthree", "a b c d e a b c d e a", "é É ß " * 9, "\x1c \x85 x y z w"]
    assert [len(s) for s in shingle_sets([t.encode() for t in texts])] == [len(word_shingles(t)) for t in texts]
