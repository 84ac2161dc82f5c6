"""Distinct word shingles of many texts at once, as 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased.  All texts of a batch are hashed together with numpy: a word's
hash is a sum over its bytes, a shingle's a sum over its words, each term
multiplied by a power that depends on the place.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
_MIX, _BYTE_STEP, _WORD_STEP = (int(x) | 1 for x in _random.integers(1 << 62, 1 << 63, 3, np.uint64))
#: A random number for each byte; capitals have that of their small letter, white space has 0.
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BYTE[_IS_SPACE] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(29))


def _powers(step: int, n: int) -> np.ndarray:
    powers = np.full(n, step, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and the number of words before each text, with the total as last."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(text) + 1 for text in texts])
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = _BYTE[data[starts[0]:]]
    # Spaces between words have terms of 0, so only places inside words need a power.
    longest = int(place[terms != 0].max()) + 1
    terms *= _powers(_BYTE_STEP, longest)[np.minimum(place, longest - 1)]
    return _mixed(np.add.reduceat(terms, starts - starts[0])), bounds


def shingle_sets(texts: list[bytes], words: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, sorted.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    hashes, bounds = word_hashes(texts)
    powers = _powers(_WORD_STEP, words)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words if len(joined) else 0):
        joined += hashes[k:len(hashes) - words + 1 + k] * powers[k]
    joined = _mixed(joined)
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= words:
            own = np.sort(joined[first:last - words + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif last > first:
            short = (hashes[first:last] * powers[:last - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append(_mixed(short + np.uint64(last - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
