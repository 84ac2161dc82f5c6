"""The pipeline keeps clean documents and leaves no copies."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import exact_dedup, near_copies
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir(folder))
        assert docs.columns == columns, name
        docs.write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/{folder}-{len(sizes)}-{name.replace(' ', '-')}")
        docs = spark.read.parquet(path)
        sizes.append(docs.count())
    start, good, different, single, _ = sizes
    assert start > good > 0.8 * start and good > different > single > 0.7 * good
    assert docs.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 2
    ids = corpus_pipeline.encode(spark, docs, data_dir(folder))
    assert ids.where("n_tokens > 0").count() == docs.where("text <> ''").count()


def test_run(spark):
    found = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert found.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "decoded_sha256"] and found.count() > 50
    texts = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("decoded_sha256"))
    assert found.join(texts, ["doc_id", "decoded_sha256"], "left_anti").count() == 0


def test_one_document_of_each_group_stays(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(3, words), (2, words + " x"), (9, "other"), (9, None), (8, ""), (2, "another text"), (None, words + " y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[1], *rows[2:6]]))


def test_columns_may_have_any_names(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(1, words, "a", "b", "c"), (2, words, "d", "e", "f"), (3, words + " end", "g", "h", "i"), (4, "other", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, locator string, gone_id string, row string")
    assert sorted(map(tuple, exact_dedup.without_copies(docs).collect())) == [rows[0], rows[2], rows[3]]
    assert sorted(map(tuple, near_copies.without_near_copies(docs).collect())) == [rows[0], rows[3]]
