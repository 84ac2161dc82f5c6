"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on the words in which toxic
texts differ from ordinary ones and one on ordinary words.  A text is cut
into windows of one word with the spaces around it; longer windows drown
the difference in chance matches.  A window is compressed after a phrase that
both dictionaries hold, and only the bytes it adds count, so that what every
compressed frame costs doesn't hide the gain of a short window.  A window to
which the toxic dictionary adds fewer bytes than the ordinary one points to
toxicity.  How many windows gain how many bytes is turned into a probability
by logistic regression on labelled texts that the dictionaries have not seen.

Only the fit works on a sample, bounded by ``SAMPLE_TOXIC``,
``SAMPLE_ORDINARY`` and ``SAMPLE_CHARS``; scoring reads every text whole.

Edge cases: null and blank texts have no windows and get the score of a text
without evidence; equal texts get equal scores; without labelled texts of
both kinds every score is the share of toxic ones, or 0; labels other than
0 and 1 are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the fit uses at most, and the length beyond which it leaves a text out.
SAMPLE_TOXIC, SAMPLE_ORDINARY, SAMPLE_CHARS = 3000, 6000, 20_000
#: Bytes of a dictionary.
DICTIONARY_BYTES = 2048
#: Gains in bytes that count as evidence, each by itself.
GAINS = (1, 2, 3, 4, 5, 6)
#: A worker forgets the gains of words when it knows more than this many.
KNOWN_WORDS = 1_000_000

#: Precedes every window and is in both dictionaries.
_PHRASE = b" what both dictionaries know well "
_SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=16, hash_log=12, chain_log=12, search_log=4, min_match=3, strategy=zstandard.STRATEGY_BTOPT,
    write_content_size=False, write_checksum=False, write_dict_id=False)


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _beginnings(words: Iterable[str]) -> set[str]:
    return {word[:n] for word in set(words) for n in range(4, 9) if len(word) >= n}


def _distinct(texts: list[str]) -> list[list[str]]:
    """The words of each text, leaving out most near copies: texts with the same least hash of three words in a row."""
    found = {}
    for text in sorted(texts):
        words = _words(text)
        found.setdefault(min(xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))), words)
    return list(found.values())


def _telling(toxic: list[list[str]], ordinary: list[list[str]], ratio: float = 8, share: float = 0.015) -> set[str]:
    """Beginnings of words that are in at least ``share`` of the toxic texts and ``ratio`` times rarer in ordinary ones."""
    seen = Counter(b for words in toxic for b in _beginnings(words))
    often = {b: n for b, n in seen.items() if n >= max(4, share * len(toxic))}
    usual = Counter(b for words in ordinary for b in _beginnings(words) if b in often)
    return {b for b, n in often.items() if n / len(toxic) >= ratio * (usual[b] + 1) / len(ordinary)}


def _dictionary(samples: list[str]) -> bytes:
    """The most useful ``DICTIONARY_BYTES`` of the samples; all of them where they are too few to train on."""
    content = [f" {s} ".encode() for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, content, k=24, d=6).as_bytes()[-DICTIONARY_BYTES:]
    except zstandard.ZstdError:
        return b"".join(content)[-DICTIONARY_BYTES:] or b" " * 8


def _added_bytes(dictionary: bytes):
    """A function from a window to the bytes by which it lengthens the compressed phrase."""
    held = zstandard.ZstdCompressionDict(_PHRASE + dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=_SETTINGS)
    compress = zstandard.ZstdCompressor(compression_params=_SETTINGS, dict_data=held).compress
    alone = len(compress(_PHRASE))
    return lambda window: len(compress(_PHRASE + window)) - alone


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights of the evidence they give."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(GAINS) + 2))

    def scorer(self):
        """Functions from a text to its evidence and to its score; they remember the gains of the words they have seen."""
        as_toxic, as_ordinary = _added_bytes(self.toxic), _added_bytes(self.ordinary)
        known: dict[str, int] = {}

        def evidence(text: str | None) -> np.ndarray:
            words = _words(text)
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word in set(words).difference(known):
                window = f" {word} ".encode()
                known[word] = max(0, min(GAINS[-1], as_ordinary(window) - as_toxic(window)))
            counts = np.bincount(np.fromiter(map(known.__getitem__, words), np.int64, len(words)), minlength=GAINS[-1] + 1)
            at_least = counts[::-1].cumsum()[::-1][list(GAINS)]
            return np.concatenate((np.log1p(at_least), [math.log1p(len(words)) / 5, 1]))

        return evidence, lambda text: float(1 / (1 + np.exp(-np.clip(evidence(text) @ self.weights, -30, 30))))


def fit_texts(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train on labelled texts: three of five for the dictionaries, the others for the weights."""
    if not toxic or not ordinary:
        model = ToxicityModel(b" " * 8, b" " * 8)
        model.weights[-1] = 30 if toxic else -30
        return model
    toxic, ordinary = _distinct(toxic), _distinct(ordinary)
    parts = [(words[:max(1, len(words) * 3 // 5)], words[len(words) * 3 // 5:]) for words in (toxic, ordinary)]
    (toxic, toxic_rest), (ordinary, ordinary_rest) = parts
    telling = _telling(toxic, ordinary)
    tells = lambda word: any(word[:n] in telling for n in range(4, 9))
    model = ToxicityModel(_dictionary([" ".join(filter(tells, words)) for words in toxic]),
                          _dictionary([" ".join(w for w in words if not tells(w)) for words in ordinary]))
    evidence, _ = model.scorer()
    x = np.array([evidence(" ".join(words)) for words in [*toxic_rest, *ordinary_rest]]).reshape(-1, len(GAINS) + 2)
    y = np.repeat([1.0, 0.0], [len(toxic_rest), len(ordinary_rest)])
    for _ in range(30):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * model.weights
        model.weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1]), slope)
    return model


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        toxic: str = "toxic") -> ToxicityModel:
    """Train on a sample of the documents that ``labels`` marks, chosen by a hash of their ids."""
    chosen = []
    for label, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_ORDINARY)):
        sample = labels.where(F.col(toxic) == label).select(F.col(doc_id).alias("id")).distinct().orderBy(
            F.xxhash64("id"), "id").limit(most)
        # At most a few thousand ids, so they can go to every task.
        rows = docs.join(F.broadcast(sample), docs[doc_id] == sample["id"], "left_semi").where(
            F.length(text) <= SAMPLE_CHARS).select(text).orderBy(F.xxhash64(text)).limit(most)
        chosen.append([row[0] for row in rows.collect()])
    return fit_texts(*chosen)


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every document: 0 to 1, higher where a toxic label is likelier."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, of = model.scorer()
        for batch in batches:
            scores = pa.array([of(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema[0].dataType.simpleString()}, score double")
