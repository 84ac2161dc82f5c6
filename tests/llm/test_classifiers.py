"""Toxicity and quality scores against labels that the training has not seen."""

import random

import pytest
from pyspark.sql import functions as F

from strata.llm import jobs, quality, toxicity
from tests.conftest import data_dir

DOCS = "doc_id long, text string, source string, lang string"


def test_toxicity_on_held_out_labels(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    found = jobs.toxicity_job(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out").toPandas()
    assert ((found["predicted"] == 1) == (found["toxic"] == 1)).mean() > 0.92
    assert found[found["toxic"] == 1]["score"].mean() > 4 * found[found["toxic"] == 0]["score"].mean()
    assert found["score"].between(0, 1).all()
    assert (found[found["toxic"] == 1]["predicted"] == 1).mean() > 0.45
    assert (found[found["toxic"] == 0]["predicted"] == 1).mean() < 0.03


def test_short_windows_show_a_gain():
    """A short word that only the toxic dictionary knows adds fewer bytes there, whatever a frame costs."""
    known, unknown = (toxicity._added_bytes(text) for text in (b" grub grumb ", b" fine words "))
    assert known(b" grub ") < unknown(b" grub ")
    assert known(b" zqxv ") == unknown(b" zqxv ")


def made_up_texts(n, marker, seed):
    """Random words, every fifth of them ``marker``: texts made up for the test."""
    draw = random.Random(seed)
    return [" ".join(marker if marker and draw.random() < 0.2 else "".join(draw.choices("abdeiklmnorstu", k=6))
                     for _ in range(60)) for _ in range(n)]


def test_toxicity_finds_marked_texts():
    model = toxicity.fit_texts(made_up_texts(60, "grumblefoot", 1), made_up_texts(120, "", 2))
    _, score = model.scorer()
    assert min(map(score, made_up_texts(20, "grumblefoot", 3))) > 0.7 > max(map(score, made_up_texts(20, "", 4)))


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", "en"), (2, "", "a", "en"), (None, "x " * 50000, None, None)], DOCS)
    labels = spark.createDataFrame([(1, 5)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert [r["doc_id"] for r in found] == [1, 2, None] and all(0 <= r["score"] <= 1 for r in found)
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).collect() == []


def test_quality_on_held_out_labels(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    held = F.xxhash64("doc_id") % 3 == 0
    judged = quality.judge(docs, quality.fit(docs, labels.where(~held))).select("row.doc_id", "score")
    found = judged.join(labels.where(held), "doc_id").toPandas()
    rejected = found["score"] < 0.5
    assert rejected[found["quality"] == 1].mean() < 0.02
    assert rejected[found["quality"] == 0].mean() > 0.8


def test_sparse_groups_are_shrunk_towards_those_above(spark):
    rows = [("a", "x", 1.0)] * 300 + [("a", "y", 0.0)] + [("b", "x", 0.0)] * 300 + [("b", "y", 1.0)] + [(None, None, 1.0)]
    found = quality.group_posteriors(spark.createDataFrame(rows, "site string, path string, good double"), ["site", "path"])
    share = {(r["site"], r["path"]): r["posterior"] for r in found.collect()}
    assert share["a", "x"] > 0.95 and share["b", "x"] < 0.05
    assert 0.3 < share["a", "y"] < share["a", "x"] and share["b", "x"] < share["b", "y"] < 0.7
    assert len(share) == 5


@pytest.mark.parametrize("labelled", [True, False])
def test_quality_of_odd_rows(spark, labelled):
    docs = spark.createDataFrame([(1, None, "a", "en"), (2, "fine words here", None, None), (2, "fine words here", None, None),
                                  (None, "$$$ " * 9, "a", "de")], DOCS).withColumn("score", F.lit("kept"))
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, None)] if labelled else [(7, 1)], "doc_id long, quality int")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id = 2").count() == 2
    assert labelled or kept.count() == 4
    assert quality.good_documents(docs.limit(0), labels).collect() == []
