"""Records of one person against a comparison of every two records."""

import unicodedata
from itertools import combinations

import pytest
from strata.plans import people
from tests.conftest import data_dir


def _name(text):
    return "".join(c for c in unicodedata.normalize("NFD", (text or "").strip(" ").lower()) if not unicodedata.combining(c))


def _near(a, b):
    if not a or not b:
        return False
    if a == b:
        return True
    if len(a) == len(b):
        differing = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differing) == 1 or (len(differing) == 2 and differing[1] == differing[0] + 1
                                       and a[differing[0]] == b[differing[1]] and a[differing[1]] == b[differing[0]])
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute(records):
    group = {r["id"]: r["id"] for r in records}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    facts = [(r["id"], _name(r["firstname"]), _name(r["lastname"]), {
        "e" + (r["email"] or "").strip(" ").lower(), "t" + (r["taxvat"] or "").strip(" ").lstrip("0"), "d" + (r["dob"] or "")} - {"e", "t", "d"})
        for r in records]
    for a, b in combinations(facts, 2):
        if a[3] & b[3] and _near(a[1], b[1]) and _near(a[2], b[2]):
            low, high = sorted((root(a[0]), root(b[0])))
            group[high] = low
    out = {}
    for r in records:
        out.setdefault(root(r["id"]), []).append(r)
    rows = []
    for person, own in out.items():
        own.sort(key=lambda r: r["id"])
        newest = sorted(own, key=lambda r: r["datalog"], reverse=True)
        details = [next((r[c] for r in newest if (r[c] or "").strip(" ")), None) for c in ("email", "taxvat", "dob")]
        rows.append((person, [r["id"] for r in own], *details))
    return sorted(rows)


def test_slips(spark):
    pairs = [("ana", "ana"), ("ana", "anna"), ("ana", "aan"), ("ana", "an"), ("ana", "bna"), ("ana", "naa"), ("ab", "cd"), ("a", "b"),
             ("abcd", "badc"), ("a", ""), ("abc", "cba"), ("aab", "aba"), ("x", "xy"), ("xyz", "zxy")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    found = rows.select("a", "b", people.near_names(rows["a"], rows["b"]).alias("near")).where("b <> ''").collect()
    assert [(r["a"], r["b"]) for r in found if r["near"] != _near(r["a"], r["b"])] == []


def test_values_with_one_name_are_not_filed(spark):
    groups = spark.createDataFrame([("e:a", "ana", "lima", 1), ("d:b", "ana", "lima", 1), ("d:b", "anna", "lima", 2)],
                                   "value string, first string, last string, a long")
    assert sorted(r["a"] for r in people.comparable(groups).where("value = 'd:b'").collect()) == [1, 2]
    assert people.comparable(groups).where("value = 'e:a'").isEmpty()
