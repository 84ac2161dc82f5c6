"""Removal of repeated byte strings against a dictionary of all strings."""

import hashlib
import random

import pytest

from strata.llm import jobs, repeated_bytes
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string"


def brute(rows, length=50):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - length + 1 if i is not None else 0):
            part = text[at:at + length]
            first[part] = min(i, first.get(part, i))
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1 if i is not None else 0):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_equals_dictionary_of_strings(spark, monkeypatch, folder):
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 300_000)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.repeated_bytes_job(spark, data_dir(folder)).collect()), key=repr) == brute(rows)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SLICE_BYTES", 700)
    draw = random.Random(4)
    a, b = ("".join(draw.choices("abcé ", k=900)) for _ in range(2))
    rows = [(3, a + b), (2, b), (2, b), (2, b[:400] + a[:60]), (1, a[200:249]), (5, a[200:250]), (7, None), (8, ""), (None, a),
            (9, "x" * 3000), (10, "x" * 200 + "ab" * 100), (11, "ab" * 90 + "\0" * 70), (12, "\0" * 60), (4, b[::-1] + b[300:])]
    found = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    digest = [(*r[:4], hashlib.sha256(bytes(r["kept"])).hexdigest()) for r in found]
    assert sorted(digest, key=repr) == brute(rows)
    assert repeated_bytes.drop_repeated_bytes(spark.createDataFrame([], SCHEMA)).collect() == []
