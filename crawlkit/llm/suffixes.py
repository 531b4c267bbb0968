"""Order of the suffixes of a text by two-stage sorting, and what neighbours share."""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (UTF-8 bytes), ordered by their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted; the others are put in place by
    one scan over the buckets of equal first bytes, each before the suffixes it precedes.
    """
    n = len(data)
    changes = np.append(np.flatnonzero(data[1:] != data[:-1]) + 1, n)
    run = np.searchsorted(changes, np.arange(n), side="right")
    following = np.append(data, 0).astype(np.int16)[changes]
    following[-1] = -1
    smaller = data < following[run]
    padded = np.concatenate([data + np.uint8(1), np.zeros(depth, np.uint8)])
    direct = np.flatnonzero(smaller)
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]).view(f"S{depth}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def induce(placed: np.ndarray) -> None:
        before = placed[placed > 0] - 1
        before = before[~smaller[before]]
        before = before[data[before] > data[before + 1]]
        first = data[before]
        by_byte = np.argsort(first, kind="stable")
        values, starts = np.unique(first[by_byte], return_index=True)
        for value, part in zip(values, np.split(before[by_byte], starts[1:])):
            induced[value].append(part)

    if n:
        induced[data[-1]].append(np.array([n - 1]))
    for byte in range(256):
        bucket, newest = [], np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(newest):
            bucket.append(newest)
            newest = newest[newest > 0] - 1
            newest = newest[(data[newest] == byte) & ~smaller[newest]]
        bucket.append(direct[bounds[byte]:bounds[byte + 1]])
        placed = np.concatenate(bucket)
        if len(placed):
            induce(placed)
            order.append(placed)
    return np.concatenate(order) if order else np.zeros(0, np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int, step: int = 100_000) -> np.ndarray:
    """How many bytes, up to ``depth``, each suffix of ``order`` shares with the one before it."""
    views = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)
    shared = np.zeros(len(order), np.int64)
    for at in range(1, len(order), step):
        these = order[at:at + step]
        differ = views[these] != views[order[at - 1:at - 1 + len(these)]]
        shared[at:at + step] = np.where(differ.any(1), differ.argmax(1), depth)
    return shared
