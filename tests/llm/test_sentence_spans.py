"""Removal of repeated passages against a plain reading of the rule, and passages without full stops."""

import hashlib
import os
import random
import re

import pytest

from strata.llm import jobs, sentence_spans
from strata.llm.shingles import word_hashes
from tests.conftest import data_dir

SPACE = " \t\n\x0b\x0c\r"


def parts(text):
    """``(part with the white space after it, weight)`` for each sentence or part of a long one."""
    out = []
    words = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text)
    sentences = [[]]
    for word in words:
        sentences[-1].append(word)
        bare = word.rstrip(SPACE)
        if "\n" in word or bare != word and bare[-1] in ".!?":
            sentences.append([])
    for sentence in filter(None, sentences):
        order = [int(word_hashes([word.encode()])[0][0]) for word in sentence] if len(sentence) >= 16 else []
        cuts = [i for i in range(8, len(sentence) - 7) if any(
            order[i] == min(order[k:k + 6]) for k in range(i - 5, i + 1))]
        for a, b in zip([0, *cuts], [*cuts, len(sentence)], strict=True):
            out.append(("".join(sentence[a:b]), b - a if cuts else 7))
    if out:
        out[0] = (text[:len(text) - len(text.lstrip(SPACE))] + out[0][0], out[0][1])
    return out


def brute(rows):
    cut, first, found = [parts(text or "") for _, text in rows], {}, []
    for (doc_id, _), own in zip(rows, cut, strict=True):
        for at in range(len(own)):
            upto, weight = at, 0
            while upto < len(own) and weight < 21:
                weight += own[upto][1]
                upto += 1
            if weight >= 21 or at == 0:
                key = tuple(part.strip(SPACE) for part, _ in own[at:upto])
                found.append((doc_id, at, upto, key))
                first[key] = min((doc_id, at), first.get(key, (doc_id, at)))
    gone = {(doc_id, k) for doc_id, at, upto, key in found if first[key] != (doc_id, at) for k in range(at, upto)}
    out = []
    for (doc_id, text), own in zip(rows, cut, strict=True):
        kept = "".join(part for k, (part, _) in enumerate(own) if (doc_id, k) not in gone) if own else text or ""
        out.append((doc_id, len(own) or int(bool(text)), sum((doc_id, k) in gone for k in range(len(own))),
                    hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_plain_reading_of_the_rule(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip(f"no folder {folder}")
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.repeated_spans_job(spark, data_dir(folder)).collect())) == brute(rows)


def test_passage_without_full_stops_is_found_wherever_it_begins(spark):
    draw = random.Random(3)

    def words(n):
        return [f"w{draw.randrange(10**9)}" for _ in range(n)]

    rows = []
    for i in range(200):
        passage = words(50)
        rows += [(2 * i + k, " ".join(words(draw.randrange(40)) + passage + words(draw.randrange(40)))) for k in range(2)]
    found = sentence_spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found if r["n_removed"]} == {2 * i + 1 for i in range(200)}
