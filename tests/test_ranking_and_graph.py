"""Distributed order statistics and connected components against brute force on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.operators.ranking import gaps_by_key, lower_median_by_group, running_total_by_key, strictly_smaller_count


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    out = []
    for i in range(600):
        key = 100 if i % 3 == 0 else rnd.randint(1, 40)  # one hot key holds a third of the rows
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        out.append((i, key, t, rnd.choice([None, 1.0, 2.5, 7.0, 7.0, 10.25]), rnd.randint(0, 9)))
    return out


def test_strictly_smaller_count(spark, rows):
    df = spark.createDataFrame(rows, "i long, k long, t timestamp, v double, w int")
    got = {r["i"]: r["s"] for r in strictly_smaller_count(df, "w", "s", buckets=4).collect()}
    ws = [r[4] for r in rows]
    assert got == {r[0]: sum(1 for x in ws if x < r[4]) for r in rows}
    got = {r["i"]: r["s"] for r in strictly_smaller_count(df, "v", "s", descending=True, buckets=3).collect()}
    vs = [r[3] for r in rows if r[3] is not None]
    assert got == {r[0]: (None if r[3] is None else sum(1 for x in vs if x > r[3])) for r in rows}


def test_running_total_and_gaps(spark, rows):
    df = spark.createDataFrame(rows, "i long, k long, t timestamp, v double, w int")
    got = {r["i"]: (r["running_total"], r["row_no"]) for r in
           running_total_by_key(df, "k", "t", "i", F.coalesce("v", F.lit(0.0))).collect()}
    for key in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        total = 0.0
        for n, r in enumerate(mine, start=1):
            total += r[3] or 0.0
            assert got[r[0]][1] == n and got[r[0]][0] == pytest.approx(total)
    gaps = {r["k"]: r for r in gaps_by_key(df, "k", "t").collect()}
    for key in {r[1] for r in rows}:
        times = sorted(r[2] for r in rows if r[1] == key)
        if len(times) < 2:
            assert key not in gaps
            continue
        diffs = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        assert gaps[key]["rows"] == len(times)
        assert gaps[key]["max_gap_seconds"] == pytest.approx(max(diffs))
        assert gaps[key]["mean_gap_seconds"] == pytest.approx(sum(diffs) / len(diffs))


def test_lower_median(spark, rows):
    df = spark.createDataFrame(rows, "i long, k long, t timestamp, v double, w int")
    got = {r["k"]: r["m"] for r in lower_median_by_group(df, ["k"], "w", "m").collect()}
    for key in {r[1] for r in rows}:
        ws = sorted(r[4] for r in rows if r[1] == key)
        assert got[key] == ws[(len(ws) + 1) // 2 - 1]


def test_connected_components(spark):
    # made-up links between ids through shared values, including a chain and a shared hub
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (7, "e"), (3, "f"), (8, "f")]
    df = spark.createDataFrame(links, "id long, link string")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 1, 4: 4, 5: 5, 6: 5, 7: 7}
