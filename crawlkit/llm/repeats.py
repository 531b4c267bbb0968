"""Removal of long byte strings that an earlier document already has.

Every string of ``length`` bytes has an anchor, the smallest hash among its short substrings,
so equal strings of two documents have equal anchors. Only stretches whose anchor stands in
several documents are compared: each anchor's different stretches are put into one text,
whose suffixes are ordered by two-stage sorting, and neighbours that share ``length`` bytes
are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.encoding import slices, utf8
from crawlkit.llm.shingles import mix
from crawlkit.llm.suffixes import common_prefixes, suffix_order
from crawlkit.llm.text import discard, stored
from crawlkit.operators.common import broadcast_if_small
from crawlkit.workers import ship

#: Bytes of an anchor, at least 8. Texts share shorter ones by chance, the more the more texts there are; longer ones are more numerous.
GRAM = 24
PACKED = ["bucket", "anchors", "doc_ids"]
#: Stands for the documents of an anchor that several documents of a batch have.
SHARED = np.iinfo(np.int64).min
#: Bytes of text whose anchors share a bucket: about a sixth of that in memory.
BUCKET_BYTES = 32_000_000
#: Most passes over the stretches. Each takes its own anchors, so only that part of a large input is shuffled at a time.
PASSES = 4
#: Bytes of text for each pass, up to ``PASSES``: small inputs need only one.
PASS_BYTES = 128_000_000


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``length``-byte strings with one anchor: anchor, first start, last start.

    An anchor stands for ``gram`` bytes. No string crosses the end of its text.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    wide = np.concatenate([data, np.zeros(gram, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(data) + gram - 8, np.uint64)
    for k in range(8):
        eight |= wide[k:k + len(eight)] << np.uint64(8 * k)
    grams = np.zeros(len(data), np.uint64)
    for k in [*range(0, gram - 8, 8), gram - 8]:
        grams = mix(grams + eight[k:k + len(data)])
    width, reach = length - gram + 1, 1
    while 2 * reach <= width:
        grams = np.minimum(grams[:-reach], grams[reach:])
        reach *= 2
    anchors = np.minimum(grams[:n], grams[width - reach:width - reach + n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[1:][text]
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return anchors[first].view(np.int64), first, ends


def _planes(ids: np.ndarray) -> bytes:
    """The first bytes of all 64-bit ``ids``, then their second ones and so on: similar ids take little space in a shuffle."""
    return np.ascontiguousarray(ids).view(np.uint8).reshape(-1, 8).T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    """The ids that ``_planes`` took apart."""
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _anchors(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """``bucket``, ``anchors``, ``doc_ids``: the anchors of many documents, packed by bucket.

    An anchor that several documents of one batch have is known to be shared: it goes to the
    bucket once, and its documents to a negative bucket, one for each batch. So a bucket never gets more
    entries for an anchor than there are batches.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                data, offsets = utf8(texts)
                anchors, first, _ = stretches(data, offsets, length)
                doc_ids = batch.column(0).slice(at, len(texts)).to_numpy()[np.searchsorted(offsets, first, side="right") - 1]
                batch_id = mix(batch.column(0).slice(at, 1).to_numpy().view(np.uint64))[0]
                at += len(texts)
                order = np.lexsort((doc_ids, anchors))
                anchors, doc_ids = anchors[order], doc_ids[order]
                opens = np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)]
                new = opens | np.append(True, doc_ids[1:] != doc_ids[:-1])[:len(anchors)]
                anchors, doc_ids, opens = anchors[new], doc_ids[new], opens[new]
                shared = np.repeat(np.diff(np.flatnonzero(np.append(opens, True))) > 1, np.diff(np.flatnonzero(np.append(opens, True))))
                bucket = (anchors[opens].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                owners = np.where(shared[opens], SHARED, doc_ids[opens])
                order = np.lexsort((owners, bucket))
                sent, owners = anchors[opens][order], owners[order]
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1)) if buckets < len(sent) else np.arange(len(sent) + 1)
                packed = [(int(bucket[order[i]]), sent[i:j].tobytes(), _planes(owners[i:j])) for i, j in zip(ends[:-1], ends[1:]) if i < j]
                if shared.any():
                    packed.append((-1 - int(batch_id % np.uint64(buckets)), anchors[shared].tobytes(), _planes(doc_ids[shared])))
                if packed:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed), [pa.int64(), pa.binary(), pa.binary()])], PACKED)

    return documents.select("doc_id", "text").mapInArrow(rows, "bucket long, anchors binary, doc_ids binary")


def _marks(packed: DataFrame) -> DataFrame:
    """``doc_id``, ``anchors``: the anchors of each document that other documents have too."""
    def by_document(anchors: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
        order = np.argsort(doc_ids, kind="stable")
        anchors, doc_ids = anchors[order], doc_ids[order]
        starts = np.flatnonzero(np.append(True, doc_ids[1:] != doc_ids[:-1])[:len(doc_ids)])
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(doc_ids)), pa.int32()), pa.array(anchors))
        return pa.table([pa.array(doc_ids[starts]), lists], names=["doc_id", "anchors"])

    def shared(bucket: pa.Table) -> pa.Table:
        anchors = np.frombuffer(b"".join(bucket["anchors"].to_pylist()), np.int64)
        doc_ids = np.concatenate([_ids(packed) for packed in bucket["doc_ids"].to_pylist()])
        if bucket["bucket"][0].as_py() < 0:
            return by_document(anchors, doc_ids)
        order = np.argsort(anchors, kind="stable")
        anchors, doc_ids = anchors[order], doc_ids[order]
        bounds = np.flatnonzero(np.append(np.append(True, anchors[1:] != anchors[:-1]), True))
        kept = np.repeat(np.diff(bounds) > 1, np.diff(bounds)) & (doc_ids != SHARED)
        return by_document(anchors[kept], doc_ids[kept])

    found = packed.groupBy("bucket").applyInArrow(shared, "doc_id long, anchors array<long>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))


def _pieces(marked: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``doc_id``, ``start``, ``piece``: the bytes around each document's marked anchors."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                data, offsets = utf8(texts)
                anchors, first, last = stretches(data, offsets, length)
                owner = np.searchsorted(offsets, first, side="right") - 1
                marks = batch.column(2).slice(at, len(texts))
                marked_by = np.repeat(np.arange(len(texts)), marks.value_lengths().to_numpy(zero_copy_only=False))
                wanted = np.isin(_pair(anchors, owner), _pair(marks.flatten().to_numpy(), marked_by))
                text, first, last = data.tobytes(), first[wanted], last[wanted]
                yield pa.RecordBatch.from_arrays([pa.array(anchors[wanted]), batch.column(0).slice(at, len(texts)).take(pa.array(owner[wanted])),
                                                  pa.array(first - offsets[owner[wanted]]), pa.array([text[a:b + length] for a, b in zip(first, last)], pa.binary())],
                                                 ["anchor", "doc_id", "start", "piece"])
                at += len(texts)

    return marked.select("doc_id", "text", "anchors").mapInArrow(rows, "anchor long, doc_id long, start long, piece binary")


def _finer(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """The strings of ``pieces`` in shorter pieces, around anchors of ``gram`` bytes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(2).to_pylist()
            text, offsets = b"".join(held), np.cumsum([0, *map(len, held)])
            anchors, first, last = stretches(np.frombuffer(text, np.uint8), offsets, length, gram)
            owner = np.searchsorted(offsets, first, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(anchors), batch.column(0).take(pa.array(owner)), pa.array(batch.column(1).to_numpy()[owner] + first - offsets[owner]),
                                              pa.array([text[a:b + length] for a, b in zip(first, last)], pa.binary())], ["anchor", "doc_id", "start", "piece"])

    return pieces.select("doc_id", "start", "piece").mapInArrow(rows, "anchor long, doc_id long, start long, piece binary")


def _pair(anchors: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One 64-bit value for an anchor of a document within a batch."""
    return mix(anchors.view(np.uint64) + mix(owner.astype(np.uint64) + np.uint64(1)))


def earliest(pieces: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, the smallest owner of each of its ``length``-byte strings among all pieces."""
    data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    whole = np.arange(len(data)) + length <= np.repeat(ends, sizes)
    owner = np.repeat(owners, sizes)
    order = suffix_order(data, length)
    order = order[whole[order]]
    groups = np.flatnonzero(common_prefixes(data, order, length) < length)
    least = np.minimum.reduceat(owner[order], groups)
    owner[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return [owner[e - n:e - length + 1] for e, n in zip(ends, sizes)]


def _earliest(different: DataFrame, length: int, most: int = 500_000) -> DataFrame:
    """Adds to each piece the earliest document of each of its strings; anchors stay together."""
    def solve(held: list[dict]) -> pa.RecordBatch:
        found = earliest([r["piece"] for r in held], np.array([r["first"] for r in held]), length)
        return pa.RecordBatch.from_arrays([pa.array([r["anchor"] for r in held], pa.int64()), pa.array([r["id"] for r in held], pa.int64()),
                                           pa.array([int(f.min()) for f in found], pa.int64()), pa.array([f.astype("<i8").tobytes() for f in found], pa.binary())],
                                          ["anchor", "id", "least", "firsts"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= most and row["anchor"] != held[-1]["anchor"]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["piece"])
        if held:
            yield solve(held)

    ordered = different.select("anchor", "id", "piece", "first").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(rows, "anchor long, id long, least long, firsts binary")


def _covered(found: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and the runs (``from``, ``to``) of its bytes that an earlier document has."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, starts = (batch.column(k).to_numpy() for k in (0, 1))
            firsts = batch.column(2).to_pylist()
            sizes = np.array([len(f) // 8 for f in firsts], np.int64)
            row, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
            later = np.frombuffer(b"".join(firsts), "<i8") < doc_ids[row]
            opens, closes = later.copy(), later.copy()
            opens[1:] &= ~later[:-1] | (row[1:] != row[:-1])
            closes[:-1] &= ~later[1:] | (row[1:] != row[:-1])
            begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
            place = (starts - ends + sizes)[row[begin]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc_ids[row[begin]], begin + place, end + place + length)], ["doc_id", "from", "to"])

    return found.select("doc_id", "start", "firsts").mapInArrow(rows, "doc_id long, `from` long, `to` long")


def _joined(spans: DataFrame) -> DataFrame:
    """Each document's spans as maximal runs: ``doc_id``, ``begins``, ``ends``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for row in batch.column(1):
                begin, end = (row.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate(end[order])
                new = np.append(True, begin[1:] > end[:-1])
                begins.append(begin[new])
                ends.append(end[np.append(new[1:], True)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(begins, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))], ["doc_id", "begins", "ends"])

    grouped = spans.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    return grouped.mapInArrow(rows, "doc_id long, begins array<long>, ends array<long>")


def repeated_spans(documents: DataFrame, length: int = 50, crowd: int = 1000) -> DataFrame:
    """``doc_id``, ``begins``, ``ends``: byte runs covered by ``length``-byte strings of earlier documents.

    An anchor around which all documents have the same bytes needs no comparison. The strings
    of one with over ``crowd`` different stretches get longer anchors, which fewer documents
    share, and at last are anchors themselves, so that no anchor fills a task. Large inputs are
    cut into stretches in two halves and compared in ``PASSES`` parts, one after the other.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = min(PASSES, 1 + size // PASS_BYTES)
    marks = stored(_marks(_anchors(documents, length, 16 + size // BUCKET_BYTES)))
    if passes == 1:
        tables = [stored(_pieces(documents.join(marks, "doc_id"), length))]
        parts = tables[:]
    else:
        half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
        tables = [stored(_pieces(documents.filter(half == k).join(marks.filter(half == k), "doc_id"), length)
                         .withColumn("pass", F.pmod("anchor", F.lit(passes)).cast("int")), "pass") for k in range(2)]
        parts = [_union([t.filter(F.col("pass") == k).drop("pass") for t in tables]) for k in range(passes)]
    discard(marks)
    spans, left = map(list, zip(*(_compared(part, length, crowd) for part in parts)))
    halfway = (GRAM + length) // 2
    for gram in (halfway, (halfway + length) // 2, length):
        crowded = [c for c in left if c is not None]
        if not crowded:
            break
        finer = stored(_finer(_union(crowded), length, gram))
        more, rest = _compared(finer, length, crowd if gram < length else None)
        spans.append(more)
        tables += [finer, *crowded]
        left = [rest]
    for table in tables:
        discard(table)
    return _joined(_union(spans))


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _compared(pieces: DataFrame, length: int, crowd: int | None) -> tuple[DataFrame, DataFrame | None]:
    """Spans of ``pieces`` that earlier documents have, and what is left to compare of crowded anchors, both stored.

    A document loses a whole stretch that an earlier one has too, so of a crowded anchor's
    stretches only the first document of each is left.
    """
    pieces = pieces.withColumns({"id": F.xxhash64("piece"), "size": F.length("piece")})
    whole = ["doc_id", F.col("start").alias("from"), (F.col("start") + F.col("size")).alias("to")]
    groups = stored(pieces.groupBy("anchor", "id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"), F.max("last").alias("last")).filter("first < last"))
    same = pieces.drop("piece").join(groups.filter("n = 1"), "anchor").filter(F.col("doc_id") > F.col("first")).select(*whole)
    is_crowded = F.lit(False) if crowd is None else F.col("n") > crowd
    few = pieces.join(groups.filter((F.col("n") > 1) & ~is_crowded).select("anchor"), "anchor", "left_semi")
    different = few.groupBy("anchor", "id").agg(F.min("doc_id").alias("first"), F.first("piece").alias("piece"))
    earlier = stored(_earliest(different, length))
    found = pieces.select("anchor", "id", "doc_id", "start").join(earlier, ["anchor", "id"]).filter(F.col("least") < F.col("doc_id"))
    spans, left = [same, _covered(found, length)], None
    many = groups.filter((F.col("n") > 1) & is_crowded).select("anchor")
    if n_many := many.count():
        held = pieces.join(broadcast_if_small(many, known_rows=n_many), "anchor", "left_semi")
        held = held.join(held.groupBy("anchor", "id").agg(F.min("doc_id").alias("first")), ["anchor", "id"])
        spans.append(held.filter("doc_id > first").select(*whole))
        left = stored(held.filter("doc_id = first").select("doc_id", "start", "piece"))
    spans = stored(_union(spans))
    discard(groups)
    discard(earlier)
    return spans, left


def drop_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """What stays of every document without the strings that an earlier one has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the other bytes). A byte goes if any string of ``length`` bytes over it also
    starts in a document with a smaller ``doc_id``, judged on the whole input. Null texts are
    empty; rows without ``doc_id`` stay as they are and take nothing from others; rows of one
    ``doc_id`` take nothing from each other.
    """
    ship()
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    same = F.struct(F.xxhash64("text").alias("x"), F.xxhash64(F.lit("text"), "text").alias("y"), F.octet_length("text").alias("n"))
    known = stored(rows.filter("doc_id IS NOT NULL").select("doc_id", same.alias("same")))
    firsts = known.groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = stored(known.join(firsts, "same").filter(F.col("doc_id") > F.col("first")).select("doc_id").distinct().withColumn("copy", F.lit(True)))
    copies = broadcast_if_small(copies)
    originals = rows.filter("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    spans = broadcast_if_small(stored(repeated_spans(originals, length)), max_rows=100_000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, copy, begins, ends in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                runs = [(0, len(text))] if copy and len(text) >= length else list(zip(begins or [], ends or []))
                kept = b"".join(text[a:b] for a, b in zip([0] + [end for _, end in runs], [begin for begin, _ in runs] + [len(text)]))
                out.append((doc_id, len(text), len(text) - len(kept), len(runs), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(copies, "doc_id", "left").join(spans, "doc_id", "left").select("doc_id", "text", "copy", "begins", "ends")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and a digest of what stays of every document without text repeated from earlier ones."""
    kept = drop_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
