"""Encoding equals the tiktoken library's, and decoding returns the bytes."""

import os
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from strata.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    with open(byte_bpe.ranks_path(os.environ["TOKENIZER_DIR"]), "rb") as file:
        return byte_bpe.MergeRanks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks.rank, special_tokens={})


def ids_of(encoded):
    return np.frombuffer(encoded, "<u4").tolist()


def assert_same(ranks, library, texts):
    encoded = byte_bpe.PieceEncoder(ranks).encode(texts)
    assert [ids_of(e) for e in encoded] == [library.encode_ordinary(t) for t in texts]
    assert [byte_bpe.decode_ids(ranks, e).decode() for e in encoded] == texts


def test_every_character(ranks, library):
    # The two regex libraries may know different versions of Unicode: compare what has long been assigned.
    points = [c for c in range(0x30000) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    assert_same(ranks, library, [f"a{chr(c)}a 1{chr(c)}1 {chr(c)}  {chr(c)}'s" for c in points])


def test_long_and_repetitive_pieces(ranks, library):
    assert_same(ranks, library, ["a" * 9999, "aab" * 5000, " " * 3000 + "x", "<|endoftext|>", "", "don't 'LL 'll"])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aehinorst'é 1\n日", max_size=60), max_size=8))
def test_random_texts(ranks, library, texts):
    assert_same(ranks, library, texts)


def test_odd_rows_and_clashing_columns(spark, library):
    rows = [(1, None, "x"), (1, None, "x"), (2, "a b", None), (None, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, made string")
    found = byte_bpe.decode_texts(byte_bpe.encode_texts(docs)).select("doc_id", "ids", "decoded", "made").collect()
    assert [(r[0], ids_of(r[1]), bytes(r[2]), r[3]) for r in found] == [
        (i, library.encode_ordinary(t or ""), (t or "").encode(), m) for i, t, m in rows]
    assert byte_bpe.encode_texts(docs.limit(0)).collect() == []


def test_ids_and_bytes_in_one_pass(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "日本 'll")], "doc_id long, text string")
    both = byte_bpe.encode_texts(docs, decoded="bytes")
    assert both.columns == ["doc_id", "text", "ids", "bytes"]
    assert both.collect() == byte_bpe.decode_texts(byte_bpe.encode_texts(docs), decoded="bytes").collect()
    # A second pass would keep another set of Python workers with the vocabulary.
    encoded = corpus_pipeline.encode(spark, docs.selectExpr("*", "'en' AS lang", "'web' AS source"), "")
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
