"""Files of token ids, compressed with range asymmetric numeral systems.

A file holds segments. The ids of a segment are counted once; that shared frequency table
encodes its blocks, each of which can be decoded without the others. Within a block the ids
are dealt in turn to interleaved lanes, so that numpy codes all lanes of all blocks in step.
A block has a checkpoint (its lanes' states and where their words begin) and a checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.encoding import encoder, slices, tokenizer_file
from crawlkit.llm.text import stored
from crawlkit.operators.common import broadcast_if_small
from crawlkit.workers import ship

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES, STEPS = 32, 2048
BLOCK = LANES * STEPS
SEGMENT = 64 * BLOCK

SEGMENT_TYPE = ("part int, segment int, doc_ids binary, nulls binary, lengths binary, n_ids long, "
                "symbols binary, frequencies binary, bits int, states binary, sizes binary, words binary, checksums binary")


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Different ids, their frequencies (at least 1, together a power of two) and that power."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = max(12, int(len(symbols) - 1).bit_length() + 2)
    total = 1 << bits
    scaled = np.maximum(1, counts * total // counts.sum())
    excess = int(scaled.sum()) - total
    for i in np.argsort(-scaled, kind="stable"):  # the most frequent ids take up the difference
        step = min(excess, int(scaled[i]) // 2) if excess > 0 else excess
        scaled[i] -= step
        excess -= step
        if not excess:
            break
    return symbols.astype(np.uint32), scaled.astype(np.uint32), bits


def _grid(n: int) -> np.ndarray:
    """How many ids each lane of each block has, for ``n`` ids in all."""
    blocks = -(-n // BLOCK)
    inside = np.full(blocks, BLOCK)
    inside[-1:] = n - (blocks - 1) * BLOCK
    return ((inside[:, None] - np.arange(LANES) + LANES - 1) // LANES).ravel()


def encode(ids: np.ndarray) -> dict:
    """The stored fields of one segment of ids (at least one)."""
    symbols, frequency, bits = frequencies(ids)
    below = np.concatenate([[0], np.cumsum(frequency)[:-1]]).astype(np.uint64)
    lengths = _grid(len(ids))
    padded = np.zeros(len(lengths) * STEPS, np.int64)
    padded[:len(ids)] = np.searchsorted(symbols, ids)
    steps = padded.reshape(-1, STEPS, LANES).transpose(1, 0, 2).reshape(STEPS, -1)
    state, used = np.full(len(lengths), LOW), np.zeros(len(lengths), np.int64)
    words = np.zeros((len(lengths), STEPS + 1), np.uint32)
    wide, shift = frequency.astype(np.uint64), np.uint64(bits)
    limit = wide << np.uint64(63 - bits)
    for i in range(int(lengths.max()) - 1, -1, -1):
        lanes = np.flatnonzero(lengths > i)
        s, x = steps[i, lanes], state[lanes]
        full = x >= limit[s]
        out = lanes[full]
        words[out, used[out]] = x[full] & np.uint64(0xFFFFFFFF)
        used[out] += 1
        x = np.where(full, x >> WORD, x)
        quotient, rest = np.divmod(x, wide[s])
        state[lanes] = (quotient << shift) + rest + below[s]
    kept = np.arange(STEPS + 1) < used[:, None]
    checks = [zlib.crc32(ids[i:i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    return {"n_ids": len(ids), "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequency.astype("<u4").tobytes(), "bits": bits,
            "states": state.astype("<u8").tobytes(), "sizes": used.astype("<u2").tobytes(), "words": words[kept].astype("<u4").tobytes(),
            "checksums": np.array(checks, "<u4").tobytes()}


def decode(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all by default) of a segment.

    Raises ``ValueError`` if a block's ids do not match its checksum.
    """
    symbols, frequency = (np.frombuffer(segment[k], "<u4") for k in ("symbols", "frequencies"))
    below = np.concatenate([[0], np.cumsum(frequency)[:-1]]).astype(np.uint64)
    slots = np.repeat(np.arange(len(symbols)), frequency)
    checks = np.frombuffer(segment["checksums"], "<u4")
    last = len(checks) if last is None else last
    lanes_of = slice(first * LANES, last * LANES)
    lengths, sizes = _grid(segment["n_ids"])[lanes_of], np.frombuffer(segment["sizes"], "<u2").astype(np.int64)
    next_word = np.cumsum(sizes)[lanes_of] - 1
    state = np.frombuffer(segment["states"], "<u8")[lanes_of].copy()
    words = np.frombuffer(segment["words"], "<u4").astype(np.uint64)
    wide, shift, mask = frequency.astype(np.uint64), np.uint64(segment["bits"]), np.uint64((1 << segment["bits"]) - 1)
    steps = np.zeros((STEPS, len(lengths)), np.int64)
    for i in range(int(lengths.max(initial=0))):
        lanes = np.flatnonzero(lengths > i)
        x = state[lanes]
        slot = x & mask
        s = slots[slot.astype(np.int64)]
        x = wide[s] * (x >> shift) + slot - below[s]
        low = x < LOW
        refill = lanes[low]
        x[low] = (x[low] << WORD) | words[next_word[refill]]
        next_word[refill] -= 1
        state[lanes], steps[i, lanes] = x, s
    ids = symbols[steps.reshape(STEPS, -1, LANES).transpose(1, 0, 2).ravel()[:min(segment["n_ids"], last * BLOCK) - first * BLOCK]]
    for k, check in enumerate(checks[first:last]):
        if zlib.crc32(ids[k * BLOCK:(k + 1) * BLOCK].astype("<u4").tobytes()) != check:
            raise ValueError(f"block {first + k} is damaged")
    return ids


def write_ids(documents: DataFrame, definition: str, end_id: int = 2) -> DataFrame:
    """Encodes all texts and stores their ids in ascending ``doc_id`` order; returns the stored segments.

    Parts follow each other in ``doc_id`` order, and so do the segments of a part. Null texts
    are empty; every document ends with ``end_id``. Rows of one ``doc_id`` stay separate, in
    no fixed order; null ids come first.
    """
    ship()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode_texts, part = encoder(definition, end_id), TaskContext.get().partitionId()
        held, count, done = [], 0, 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate([x[2] for x in held])
            doc_ids = pa.concat_arrays([x[0] for x in held])
            row = encode(ids) | {"part": part, "segment": done, "lengths": np.concatenate([x[1] for x in held]).astype("<i8").tobytes(),
                                 "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
                                 "nulls": doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                ids, offsets = encode_texts(texts)
                held.append((batch.column(0).slice(at, len(texts)).cast(pa.int64()), np.diff(offsets), ids))
                at += len(texts)
                count += len(ids)
                if count >= SEGMENT:
                    yield flush()
                    held, count, done = [], 0, done + 1
        if held:
            yield flush()

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(SEGMENT_TYPE))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(segments, SEGMENT_TYPE))


def read_ids(segments: DataFrame, with_ids: bool = False) -> DataFrame:
    """Each document's ``start`` among all ids, ``n_tokens`` and ``ids_crc32``, decoded from stored segments.

    ``with_ids`` adds the ids themselves, as little-endian 32-bit integers.
    """
    ship()
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (segments.select("part", "segment", inside.alias("inside")).join(totals.select("part", before.alias("before")), "part")
              .select("part", "segment", (F.col("before") + F.col("inside")).alias("start")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ids = decode(segment).astype("<u4")
                lengths = np.frombuffer(segment["lengths"], "<i8")
                ends = np.cumsum(lengths)
                texts = [ids[e - n:e].tobytes() for e, n in zip(ends, lengths)]
                doc_ids = pa.array(np.frombuffer(segment["doc_ids"], "<i8"), mask=np.frombuffer(segment["nulls"], bool))
                columns = [doc_ids, pa.array(segment["start"] + ends - lengths), pa.array(lengths), pa.array([zlib.crc32(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.binary())] * with_ids,
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids)

    return (segments.join(broadcast_if_small(starts), ["part", "segment"])
            .mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents and reads back where each document lies in them."""
    return read_ids(write_ids(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json")))
