"""Runs of repeated words against a search through every period."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import periodic_runs


def brute(words):
    """``start, length, period`` of every run, smallest period first where the same stretch has several."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def found_in(texts):
    return [list(map(tuple, runs.tolist())) for runs in periodic_runs.word_runs(texts)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("ab", min_size=1, max_size=25), st.integers(1, 9)), max_size=5), min_size=1, max_size=4))
def test_repeats_of_repeats(parts):
    texts = [list("".join(part * times for part, times in text)) for text in parts]
    assert found_in(texts) == [brute(text) for text in texts]


@pytest.mark.parametrize("seed", range(40))
def test_long_periods(seed):
    draw = random.Random(seed)
    texts = []
    for _ in range(6):
        text = []
        while len(text) < draw.choice([0, 30, 400, 1500]):
            root = draw.choices("abc" if draw.random() < 0.5 else "a" * 30 + "b", k=draw.randint(1, 300))
            if draw.random() < 0.3:
                root = root[:5] * draw.randint(1, 20) + root[:draw.randint(0, 40)]
            text += root * draw.randint(1, 4) + root[:draw.randint(0, len(root))]
        texts.append(text)
    assert found_in(texts) == [brute(text) for text in texts]


def test_words_that_grow_by_their_own_copies():
    fibonacci, thue = ["a", "ab"], "a"
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    while len(thue) < 1500:
        thue += thue.translate(str.maketrans("ab", "ba"))
    texts = [list(fibonacci[-1]), list(thue), list(thue * 3), ["a"] * 3000, []]
    assert found_in(texts) == [brute(text) for text in texts]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SLICE_BYTES", 100)
    again = "one two\n" * 20
    rows = [(1, "x " + again + "end", 0), (1, "x " + again + "end", 0), (None, again, 0), (2, None, 0), (3, "", 0), (4, " \t", 0),
            (5, "é " * 24, 0), (6, "é " * 23, 0), (7, "a b " * 30, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    found = [(r[0], r[1], list(map(tuple, r[2])), r[3]) for r in periodic_runs.periodic_runs(docs).collect()]
    assert found == [(1, 42, [(1, 40, 2)], "x one two end")] * 2 + [
        (None, 40, [(0, 40, 2)], "one two"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 24, [(0, 24, 1)], "é"),
        (6, 23, [], " ".join("é" * 23)), (7, 30, [(0, 30, 1)], "a b")]
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []
