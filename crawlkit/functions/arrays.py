"""Cutting JSON arrays into their elements without reading the values.

The bytes of many bodies are searched at once for quotes, brackets and commas; an element is
the text between two commas (or brackets) of the outermost array. Numbers, escapes and
nested values therefore stay exactly as they were written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: How much each byte opens (1) or closes (-1); a comma does neither.
_STEP = np.zeros(256, np.int8)
_STEP[[ord("["), ord("{")]] = 1
_STEP[[ord("]"), ord("}")]] = -1
_MARK = _STEP != 0
_MARK[ord(",")] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 13, 32]] = True


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _outside_strings(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Those of ``places`` that lie outside of quoted strings."""
    quotes = np.flatnonzero(data == ord('"'))
    # A quote counts unless an odd number of backslashes stands right before it.
    escaped, doubtful, back = np.zeros(len(quotes), bool), np.arange(len(quotes)), 1
    while len(doubtful := doubtful[data[np.maximum(quotes[doubtful] - back, 0)] == ord("\\")]):
        escaped[doubtful] ^= True
        back += 1
    quotes = quotes[~escaped]
    return places[np.searchsorted(quotes, places) % 2 == 0]


def split_arrays(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every element of every text: the index of its text, its position from 0, and its own text.

    Each text must be one well-formed JSON array; a null or empty one has no elements.
    """
    data, offsets = _bytes_of(texts)
    marks = _outside_strings(data, np.flatnonzero(_MARK[data])) if len(data) else np.zeros(0, np.int64)
    steps = _STEP[data[marks]]
    depth = np.cumsum(steps, dtype=np.int64)
    opens = (depth == 1) & (steps == 1)
    borders = opens | (depth == 1) & (steps == 0) | (depth == 0)
    borders, opens = marks[borders], opens[borders]
    starts, ends = borders[:-1][~opens[1:]] + 1, borders[1:][~opens[1:]]
    while (blank := _SPACE[data[starts]] & (starts < ends)).any():
        starts = starts + blank
    full = starts < ends
    starts, ends = starts[full], ends[full]
    while (blank := _SPACE[data[ends - 1]]).any():
        ends = ends - blank
    owner = np.searchsorted(offsets, starts, side="right") - 1
    first = np.searchsorted(owner, owner)
    whole = memoryview(data)
    held = b"".join([whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
    sizes = np.concatenate([[0], np.cumsum(ends - starts)])
    items = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(sizes), pa.py_buffer(held))
    return owner, np.arange(len(owner)) - first, items.cast(pa.string())


def split_batches(batches: Iterator[pa.RecordBatch], most: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, JSON arrays, by ``position`` and ``item``, one row per element.

    Bodies are cut in runs of about ``most`` bytes, so that memory doesn't grow with the batch.
    """
    for batch in batches:
        ends = np.cumsum(np.diff(_bytes_of(batch.column(-1))[1]))
        cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1), batch.num_rows]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(begin, end - begin)
            owner, position, items = split_arrays(part.column(part.num_columns - 1))
            if len(owner):
                kept = [part.column(i).take(pa.array(owner)) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(position.astype(np.int32)), items], [*part.schema.names[:-1], "position", "item"])
