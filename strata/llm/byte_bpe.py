"""Byte-level BPE encoding and decoding by merge replay over many words at once.

A text is split by ``SPLIT_PATTERN`` and each piece is encoded by itself.
Each task gathers the different pieces of the documents it reads and replays
the merges on all of them together: an inverted index leads from the rank of
a merge to the places where it applies, merges are taken in rank order, and
only the neighbours of a merged pair are looked at again.  A piece is thus
encoded once, not once per occurrence, and a piece of a million characters
costs no more per character than a short one.

Nothing is shuffled.  A task holds one slice of texts and at most
``KNOWN_PIECES`` encoded pieces plus those of the slice.

Edge cases: null counts as empty and gives no ids; special tokens are not
recognised, their strings are ordinary text; repeated rows are encoded
alike; an empty table gives an empty result.  Letters and numbers are those
of the installed ``regex`` library's version of Unicode.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task forgets its encoded pieces when it knows more than this many.
KNOWN_PIECES = 250_000
#: Characters of text that a task splits at once.
SLICE_CHARS = 2_000_000

#: The letters, numbers and white space below U+0250, for the faster splitter of texts that have no other characters.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_LATIN_SPLIT = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]++| ?[{_NUMBER}]++| ?[^{_SPACE}{_LETTER}{_NUMBER}]++"
                          rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")
_SPLIT = regex.compile(SPLIT_PATTERN)


def split_pieces(text: str) -> list[str]:
    """The matches of ``SPLIT_PATTERN`` in ``text``."""
    return (_SPLIT if _BEYOND_LATIN.search(text) else _LATIN_SPLIT).findall(text)


class MergeRanks:
    """A vocabulary of byte strings, each with its rank as id, and the merges it implies."""

    def __init__(self, lines: bytes):
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.size = max(self.rank.values()) + 1
        self.token = [b""] * self.size
        for token, rank in self.rank.items():
            self.token[rank] = token
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)])
        # Every pair of tokens that together are a token, as one number, in order, with the rank of the whole.
        merges = sorted((self.rank[token[:cut]] * self.size + self.rank[token[cut:]], rank)
                        for token, rank in self.rank.items() for cut in range(1, len(token))
                        if token[:cut] in self.rank and token[cut:] in self.rank)
        self.pair, self.whole = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        # Tokens that can merge with a neighbour at a lower rank than their own.
        parts = np.maximum(self.pair // self.size, self.pair % self.size)
        self.hasty = set(parts[self.whole < parts].tolist())

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks at which neighbouring ids merge, -1 where they don't or where either is none."""
        wanted = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
        return np.where(self.pair[at] == wanted, self.whole[at], -1)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece begins, with the end as last."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.concatenate(([0], np.cumsum(lengths + 1)))
        # Pieces lie one after the other, each followed by a place without an id.
        ids = np.full(starts[-1], -1)
        ids[np.arange(lengths.sum()) + np.repeat(np.arange(len(pieces)), lengths)] = self.of_byte[
            np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(ranks: np.ndarray, at: np.ndarray) -> None:
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for first, last in pairwise([0, *cuts.tolist(), len(at)] if len(at) else []):
                rank = int(ranks[first])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(queue, rank)
                places[rank].append(at[first:last])

        enter(self.merged(ids[:-1], ids[1:]), np.arange(len(ids) - 1))
        while queue:
            rank = heapq.heappop(queue)
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            at = at[self.merged(ids[at], ids[after[at]]) == rank]
            if rank in self.hasty and len(at) > 1:  # a merge of lower rank may follow in the same piece and come first
                _, first = np.unique(np.searchsorted(starts, at, "right"), return_index=True)
                enter(np.full(len(at) - len(first), rank), np.delete(at, first))
                at = at[first]
            if len(at) > 1 and (chained := at[1:] == after[at[:-1]]).any():  # as in "aaa": every other one, from the left
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.concatenate(([False], chained)), 0, place))
                at = at[(place - run) % 2 == 0]
            if not len(at):
                continue
            right = after[at]
            ids[at], ids[right] = rank, -2
            after[at] = right = after[right]
            before[right] = at
            left = before[at]
            enter(self.merged(np.concatenate((ids[at], ids[left])), np.concatenate((ids[right], ids[at]))),
                  np.concatenate((at, left)))
        alive = ids >= 0
        return ids[alive], np.concatenate(([0], np.cumsum(alive)))[starts]


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers and remembers the pieces it has seen."""

    def __init__(self, ranks: MergeRanks):
        self.ranks, self.known = ranks, {}

    def _learn(self, pieces: set[str]) -> None:
        new = []
        for piece in pieces:
            whole = self.ranks.rank.get(piece.encode())
            if whole is None:
                new.append(piece)
            else:
                self.known[piece] = whole.to_bytes(4, "little")
        if new:
            ids, starts = self.ranks.replay([piece.encode() for piece in new])
            ids = ids.astype("<u4").tobytes()
            self.known.update(zip(new, (ids[a:b] for a, b in pairwise((4 * starts).tolist())), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [split_pieces(text) for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def decode_ids(ranks: MergeRanks, ids: bytes) -> bytes:
    """The bytes that little-endian unsigned 32-bit ``ids`` stand for."""
    return b"".join(map(ranks.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def ranks_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The rank file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: What a Python worker keeps between tasks, by the vocabulary's identity.
_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(vocabulary) -> PieceEncoder:
    key = hash(vocabulary.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(MergeRanks(vocabulary.value))
    return _ENCODERS[key]


def _slices(texts: Iterable) -> Iterator[list[str]]:
    """``texts``, null as empty, in lists of about ``SLICE_CHARS`` characters."""
    held, chars = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= SLICE_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def _encoded(encoder: PieceEncoder, texts: pa.Array) -> list[bytes]:
    return [encoded for part in _slices(texts) for encoded in encoder.encode(part)]


def _decoded(encoder: PieceEncoder, ids: pa.Array) -> list[bytes]:
    return [decode_ids(encoder.ranks, row.as_py() or b"") for row in ids]


def _mapped(rows: DataFrame, vocabulary_file: str, source: str, targets: dict[str, Callable]) -> DataFrame:
    """``rows`` with binary columns named as in ``targets``: the first is made of ``source``, each other of the one before.

    All are made in one pass, as every further one would need Python workers
    of its own, each with the vocabulary in memory.
    """
    with open(vocabulary_file, "rb") as file:  # one vocabulary, some hundred kilobytes
        vocabulary = rows.sparkSession.sparkContext.broadcast(file.read())
    # Columns go by position, so that names may clash.
    plain = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    at, converts = rows.columns.index(source), list(targets.values())
    names = [f"made{i}" for i in range(len(converts))]

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            made = [batch.column(at)]
            for convert in converts:
                made.append(pa.array(convert(encoder, made[-1]), pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made[1:]], [*batch.schema.names, *names])

    types = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema), *(f"{n} binary" for n in names)])
    return plain.mapInArrow(convert_batches, types).toDF(*rows.columns, *targets)


def encode_texts(docs: DataFrame, vocabulary_file: str | None = None, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with a column of each text's ids, stored as little-endian unsigned 32-bit integers.

    ``decoded`` names a further column for the bytes that these ids stand for.
    """
    targets = {ids: _encoded} | ({decoded: _decoded} if decoded else {})
    return _mapped(docs, vocabulary_file or ranks_path(), text, targets)


def decode_texts(encoded: DataFrame, vocabulary_file: str | None = None, ids: str = "ids",
                 decoded: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column of the bytes that each row's ids stand for; null gives no bytes."""
    return _mapped(encoded, vocabulary_file or ranks_path(), ids, {decoded: _decoded})


def n_tokens(ids: str = "ids"):
    """How many ids a column made by ``encode_texts`` holds."""
    return (F.octet_length(ids) / 4).cast("long")
