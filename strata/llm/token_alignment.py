"""Align the tokens that two tokenizers make of the same texts.

One tokenizer is a byte-level BPE of the ``tokenizers`` library (A), the
other a ``sentencepiece`` model with byte fallback (B).  Both encode the text
behind one added space.  Each library reports where its tokens lie: A in
characters, B in bytes.  These spans are taken as they are wherever a token
ends with a character; tokens that end inside a character, and B's single
bytes, are placed by the bytes they decode to.

Neither tokenizer joins characters across a single space between two words,
so a text is cut there, every different cut is aligned once per task, and a
document is put together from its cuts.  How often two tokens are linked in
all documents is counted by Spark.

Edge cases: a text that is null or empty, or that A's or B's tokens don't
give back byte for byte (B reads U+2581 as a space), has no tokens; repeated
rows and rows without an id count like any other; other columns than id and
text are left out, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.session import materialize

#: A task remembers between half as many aligned cuts and this many, those it met last.
KNOWN_CUTS = 800_000
#: Characters of text that a task aligns at once.
SLICE_CHARS = 1_000_000
#: Counted pairs are sent to all tasks up to this many, some 20 MB, and joined by a shuffle beyond.
SMALL_COUNTS = 500_000
#: A pair of ids is one number: A's id times this, plus B's.
PAIR_BASE = 1 << 15
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
#: A text of such cuts is encoded as they are one by one.
_JOINABLE = re.compile(r" \S(?:.*\S)?", re.DOTALL)


class Aligned(NamedTuple):
    """The tokens of a text: counts, groups like ``a1,a2|b1;``, and one pair of ids per link."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes


def _bytes_of_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _token_ends(reported: np.ndarray, whole: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte after each token: as reported after ``whole`` ones, after others by the bytes since the last whole one."""
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(whole, np.arange(len(whole)), -1))
    return np.where(last < 0, total, reported[last] + total - total[last])


class Aligner:
    """Both tokenizers and the cuts they have aligned so far."""

    def __init__(self, a_file: str, b_file: str):
        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        if self.b.get_piece_size() > PAIR_BASE:
            raise ValueError(f"the second vocabulary has more than {PAIR_BASE} pieces")
        byte = _bytes_of_characters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[i] = bytes(byte[character] for character in token if character in byte)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_is_byte = np.array([self.b.is_byte(i) for i in range(len(pieces))])
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()
                        for piece, is_byte in zip(pieces, self.b_is_byte, strict=True)]
        #: Ids as text, by what follows them in a group.
        self.id_before = {mark: [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(pieces)))] for mark in ",|;"}
        self.known: dict[str, Aligned | None] = {}
        self.known_before: dict[str, Aligned | None] = {}

    def _a_tokens(self, text: str) -> tuple[list[int], np.ndarray, bytes]:
        """A's ids for ``text``, the byte after each token, and the bytes they decode to."""
        encoding = self.a.encode(text, add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int64).reshape(-1, 2)
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        byte_after = np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
        tokens = [self.a_bytes[i] for i in encoding.ids]
        whole = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        return encoding.ids, _token_ends(byte_after[spans[:, 1] - 1], whole, np.array([*map(len, tokens)])), b"".join(tokens)

    def _b_tokens(self, text: str) -> tuple[list[int], np.ndarray, bytes]:
        """The same for B, which adds the first space itself."""
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        ids = [piece.id for piece in pieces]
        tokens = [self.b_bytes[i] for i in ids]
        ends = _token_ends(np.array([piece.end for piece in pieces]) + 1, ~self.b_is_byte[ids], np.array([*map(len, tokens)]))
        return ids, ends, b"".join(tokens)

    def _learn(self, cuts: list[str]) -> None:
        """Align cuts that may be encoded one behind the other."""
        text = "".join(cuts)
        (a, a_ends, a_data), (b, b_ends, b_data) = self._a_tokens(text), self._b_tokens(text)
        if not a_data == b_data == text.encode():
            if len(cuts) == 1:
                self.known[text] = None
            else:
                self._learn(cuts[:len(cuts) // 2])
                self._learn(cuts[len(cuts) // 2:])
            return
        # Between two neighbouring ends of either kind lies one link; where both end, a group.
        link_ends = np.union1d(a_ends, b_ends)
        pairs = np.array(a)[np.searchsorted(a_ends, link_ends)] * PAIR_BASE + np.array(b)[np.searchsorted(b_ends, link_ends)]
        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # The text of all groups, token by token: A's of a group come before B's.
        group = np.searchsorted(group_ends, np.concatenate((a_ends, b_ends)))
        last = (group_ends[group] == np.concatenate((a_ends, b_ends))).tolist()
        comma, bar, semicolon = self.id_before.values()
        marked = [bar[i] if end else comma[i] for i, end in zip(a, last, strict=False)]
        marked += [semicolon[i] if end else comma[i] for i, end in zip(b, last[len(a):], strict=True)]
        marked = [marked[i] for i in np.argsort(group, kind="stable").tolist()]
        cut_ends = np.cumsum([len(cut.encode()) for cut in cuts])
        a_to, b_to, link_to, group_to = (np.searchsorted(ends, cut_ends, "right") for ends in (
            a_ends, b_ends, link_ends, group_ends))
        counts = np.diff(np.stack((a_to, b_to, group_to, a_to + b_to, link_to)), prepend=0)
        data, at_token, at_link = pairs.astype("<u4").tobytes(), 0, 0
        for cut, (n_a, n_b, n_groups, n_tokens, n_links) in zip(cuts, counts.T.tolist(), strict=True):
            groups = "".join(marked[at_token:at_token + n_tokens])
            self.known[cut] = Aligned(n_a, n_b, n_groups, groups, data[at_link:at_link + 4 * n_links])
            at_token, at_link = at_token + n_tokens, at_link + 4 * n_links

    def align(self, texts: list[str]) -> list[Aligned | None]:
        """Each text's tokens, None where it has none."""
        cuts = [_BETWEEN_WORDS.split(" " + text) if text else [] for text in texts]
        if len(self.known) > KNOWN_CUTS // 2:
            self.known, self.known_before = {}, self.known
        joined = []
        for cut in set().union(*cuts).difference(self.known):
            if cut in self.known_before:
                self.known[cut] = self.known_before[cut]
            elif _JOINABLE.fullmatch(cut):
                joined.append(cut)
            else:
                self._learn([cut])
        if joined:
            self._learn(joined)
        return [self._together([self.known[cut] for cut in own]) for own in cuts]

    @staticmethod
    def _together(parts: list[Aligned | None]) -> Aligned | None:
        if not parts or None in parts:
            return None
        n_a, n_b, n_groups, groups, pairs = zip(*parts, strict=True)
        return Aligned(sum(n_a), sum(n_b), sum(n_groups), "".join(groups), b"".join(pairs))


#: What a Python worker keeps between tasks, by the two files.
_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and last row, exclusive, of parts of about ``SLICE_CHARS`` characters."""
    first, chars = 0, 0
    for at, length in enumerate(pc.utf8_length(texts).to_pylist(), 1):
        chars += length or 0
        if chars >= SLICE_CHARS or at == len(texts):
            yield first, at
            first, chars = at, 0


def _links(aligned: list[Aligned]) -> pa.Array:
    """Each text's different pairs of ids with the number of links that hold them."""
    sizes = [len(a.pairs) // 4 for a in aligned]
    text_and_pair = np.repeat(np.arange(len(aligned)) << 32, sizes) | np.frombuffer(b"".join(a.pairs for a in aligned), "<u4")
    different, n = np.unique(text_and_pair, return_counts=True)
    starts = np.searchsorted(different, np.arange(len(aligned) + 1) << 32).astype(np.int32)
    pair = (different & 0xFFFFFFFF).astype(np.int32)
    return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays([pair, n.astype(np.int32)], ["pair", "n"]))


def align_texts(docs: DataFrame, a_file: str | None = None, b_file: str | None = None, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per text: ``doc_id, n_a, n_b, n_groups, groups, links``.

    ``groups`` lists the ids of A and B between neighbouring bytes where
    tokens of both end, as in ``a1,a2|b1;a3|b2,b3``.  ``links`` holds every
    pair of overlapping tokens as ``PAIR_BASE * a + b`` with its number ``n``.
    The files lie where TOKENIZER_DIR says by default and are read by each task.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (a_file or os.path.join(folder, "byte_bpe_50k.json"), b_file or os.path.join(folder, "piece_bpe_32k.model"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    nothing = Aligned(0, 0, 0, "", b"")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        if files not in _ALIGNERS:
            _ALIGNERS.clear()
            _ALIGNERS[files] = Aligner(*files)
        for batch in batches:
            for first, last in _slices(batch.column(1)):
                part = batch.slice(first, last - first)
                found = [a or nothing for a in _ALIGNERS[files].align(part.column(1).to_pylist())]
                n_a, n_b, n_groups, groups, _ = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)),
                     pa.array([g[:-1] for g in groups], pa.string()), _links(found)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return rows.mapInArrow(align, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, "
                                  "n_groups long, groups string, links array<struct<pair: int, n: int>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how many links hold each pair, and whether no other pair with its B id has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.pair").agg(F.sum("link.n").alias("count"))
    counts = materialize(counts.withColumn("b", F.col("pair") % PAIR_BASE))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` by the counts over all of its rows, in place of ``links``.

    The counts are joined to each text's different pairs, and a text's sums
    are taken before anything of it is shuffled.
    """
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.pair", "link.n")
    counts = materialize(link_counts(aligned))
    if counts.count() <= SMALL_COUNTS:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
