"""Passages of benchmark items in documents, against a comparison of every window with every place."""

import random
import re

from strata.llm import benchmark_overlap

DOCS, ITEMS = "doc_id long, text string, window_id string", "item_id long, text string, words string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        own, hits, found = split(text), set(), set()
        for item_id, item_text in items:
            item = split(item_text)
            for window in (item[at:at + size] for at in range(max(len(item) - size, 0) + 1) if item):
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hits.update(range(at, at + len(window)))
                        found.add(item_id)
        out.append((doc_id, len(own), sorted(hits), sorted(found - {None})))
    return sorted(out, key=repr)


def overlap(spark, docs, items):
    found = benchmark_overlap.benchmark_overlap(spark.createDataFrame([(*d, "x") for d in docs], DOCS),
                                                spark.createDataFrame([(*i, "x") for i in items], ITEMS))
    return sorted(map(tuple, found.collect()), key=repr)


def test_random_and_odd_rows(spark):
    draw = random.Random(7)

    def words(n, vocabulary="ab"):
        return " ".join(draw.choices(vocabulary, k=n))

    items = [(i, words(draw.choice([9, 10, 11, 14]))) for i in range(12)]
    items += [(1, "É b-c D"), (20, "x"), (21, "q r"), (None, "no id here"), (30, None), (31, "?!"), (32, ""), (33, "q R")]
    docs = [(i, words(draw.choice([3, 10, 40, 200]))) for i in range(25)]
    docs += [(1, "É b C d É b c e"), (2, "é b c d"), (None, "x x"), (None, "q_r"), (None, "x x"), (40, None), (41, ""), (42, " - "),
             (43, "no id here " * 3), (44, items[3][1].upper() + "."), (45, " ".join(items[4][1].split()[:8]))]
    assert overlap(spark, docs, items) == brute(docs, items)


def test_empty_tables(spark):
    assert overlap(spark, [(1, "a b c")], []) == [(1, 3, [], [])]
    assert overlap(spark, [], [(1, "a b c")]) == []


def test_clean_rows_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "some text", "p"), (2, "A question, word for word", "q"), (None, None, "r")],
                                 "doc_id long, text string, hit_id string")
    items = spark.createDataFrame([(7, "question word for word")], "item_id long, text string")
    assert [r["doc_id"] for r in benchmark_overlap.without_overlap(docs, items).collect()] == [1, None]
