"""Similar embeddings against all cosines computed directly."""

import math

import numpy as np
import pytest

from strata.llm import jobs, similar_vectors
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<double>"


def brute(rows, cosine=0.9):
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v)
              for _, v in rows]
    n = len(rows)
    linked = np.zeros((n, n), bool)
    for width in {len(v) for (_, v), ok in zip(rows, usable, strict=True) if ok}:
        at = [i for i in range(n) if usable[i] and len(rows[i][1]) == width]
        m = np.array([rows[i][1] for i in at], float)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        linked[np.ix_(at, at)] = m @ m.T >= cosine
    np.fill_diagonal(linked, False)
    low, _ = similar_vectors.connect(linked, np.array([i for i, _ in rows]), np.array([i for i, _ in rows]))
    return sorted((i, int(c), int(l), i == l) for (i, _), c, l in zip(rows, linked.sum(axis=1), low, strict=True))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_finds_what_all_cosines_show(spark, monkeypatch, folder):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 64)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").select(
        "vec_id", "embedding").collect()]
    assert sorted(tuple(r) for r in jobs.similar_vectors_job(spark, data_dir(folder)).collect()) == brute(rows)


def test_odd_rows(spark):
    rows = [(9, [1.0, 0.0]), (8, [2.0, 0.0]), (7, [1.0, 0.1]), (6, None), (5, []), (4, [0.0, 0.0]), (3, [1.0, None]),
            (2, [math.nan, 1.0]), (1, [math.inf, 1.0]), (10, [1.0]), (11, [-1.0, 0.0]), (12, [1.0, 0.0]), (13, [1e-200, 0.0])]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == brute([(i, [1.0, 0.0] if i == 13 else v) for i, v in rows])
    assert similar_vectors.similar_vectors(spark.createDataFrame(rows[3:8], SCHEMA)).count() == 5
    assert similar_vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_clusters_far_apart_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(5)
    rows = [(i, (np.eye(4)[i % 4] + rng.normal(0, 0.01, 4)).tolist()) for i in range(160)]
    blocks = similar_vectors._blocks(similar_vectors.distinct_vectors(
        spark.createDataFrame(rows, "vec_id long, vector array<double>")), math.sqrt(0.2))
    n = blocks.count()
    assert similar_vectors._near_blocks(blocks, math.sqrt(0.2)).count() < n * (n + 1) / 4
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == brute(rows)


def test_blocks_are_not_shuffled_once_for_each_pair(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 8)
    monkeypatch.setattr(similar_vectors, "GROUP_BYTES", 1000)
    rows = [(i, v) for i, v in enumerate(np.random.default_rng(6).normal(0, 1, (90, 4)).tolist())]
    blocks = similar_vectors._blocks(similar_vectors.distinct_vectors(
        spark.createDataFrame(rows, "vec_id long, vector array<double>")), math.sqrt(0.2))
    links = similar_vectors._links(blocks, similar_vectors._near_blocks(blocks, math.sqrt(0.2)), 0.9)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == brute(rows)
