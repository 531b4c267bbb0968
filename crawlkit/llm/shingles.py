"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from crawlkit.llm.encoding import utf8

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD1342543DE82EF95)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offsets of each text's words.

    Words are runs without ASCII white space, with A-Z in lower case.
    """
    data, offsets = utf8(texts)
    solid = ~_WHITE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    bounds = offsets[(offsets < len(data))]
    opens[bounds] = solid[bounds]
    begins = np.flatnonzero(opens[solid])
    place = np.arange(int(solid.sum())) - np.repeat(begins, np.diff(np.append(begins, int(solid.sum()))))
    power = np.cumprod(np.full(int(place.max(initial=0)) + 1, _STEP))
    hashes = np.add.reduceat(_BYTE[_FOLD[data[solid]]] * power[place], begins) if len(begins) else np.zeros(0, np.uint64)
    return mix(hashes), np.concatenate([[0], np.cumsum(opens)])[offsets]


def shingle_sets(texts: pa.Array, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of ``size``-word shingles, ascending within each text, and their offsets.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    many = np.maximum(counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), many)
    first = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many) + offsets[:-1][owner]
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        inside = first + k < offsets[1:][owner]
        value[inside] = mix(value[inside] + words[first[inside] + k] + np.uint64(k + 1))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
