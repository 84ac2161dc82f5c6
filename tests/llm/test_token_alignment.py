"""Alignment of two tokenizers' tokens against a plain computation over whole texts."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import token_alignment
from tests.conftest import data_dir

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def brute(tokenizers, texts):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum, groups; every token placed by the bytes it decodes to."""
    a_model, b_model = tokenizers
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    found = []
    for text in texts:
        encoding = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte[c] for c in token)) for i, token in zip(encoding.ids, encoding.tokens, strict=True)]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, b_model.id_to_piece(i)) for i in b_model.encode(text or ""))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append(([], [], [], []))
            continue
        links, groups, ends = [], [], []
        for tokens in (a, b):
            at = 0
            ends.append([at := at + len(t) for _, t in tokens])
        for i, (a_id, a_token) in enumerate(a):
            links += [(a_id, b_id) for j, (b_id, b_token) in enumerate(b)
                      if ends[1][j] > ends[0][i] - len(a_token) and ends[1][j] - len(b_token) < ends[0][i]]
        last = 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(t[0]) for t, e in zip(tokens, own, strict=True) if last < e <= cut)
                                   for tokens, own in zip((a, b), ends, strict=True)))
            last = cut
        found.append((a, b, groups, links))
    counts = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, b_id), n in counts.items():
        best[b_id] = max(n, best.get(b_id, 0))
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), ";".join(groups)) for a, b, groups, links in found]


def rows(df):
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return sorted(((r["doc_id"], *(r[c] for c in columns)) for r in df.collect()), key=repr)


def test_equals_plain_computation(spark, tokenizers):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    docs = docs.where("length(text) < 1500 or text is null")
    own = [tuple(r) for r in docs.collect()]
    expected = [(i, *r) for (i, _), r in zip(own, brute(tokenizers, [t for _, t in own]), strict=True)]
    assert rows(token_alignment.weigh_links(token_alignment.align_texts(docs))) == sorted(expected, key=repr)


def test_odd_rows(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 40)
    texts = [None, "", " ", "  \n", "a", "a  b", " a\n\tb ", "日🧿 a😀b é", "é" * 50, "a▁b c", "a b", "a b", "x" * 3000, "1 23 456",
             "<|endoftext|> <s> </s> <unk>", "don't 'll", "é  x y", "\x1c a\x85b", "\0\x01", "🧿🧿 🧿", "ﬁ ½ ™", "a\r\nb"]
    own = [(i % 20 if i % 7 else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(own, "doc_id long, text string, links string")
    expected = [(i, *r) for (i, *_), r in zip(own, brute(tokenizers, texts), strict=True)]
    assert rows(token_alignment.weigh_links(token_alignment.align_texts(docs))) == sorted(expected, key=repr)
    assert rows(token_alignment.weigh_links(token_alignment.align_texts(docs.limit(0)))) == []
