"""Packing of documents into training sequences by lexical retrieval.

Documents are laid out in the order of their most telling terms, so that like ones lie close
together in a corpus of any size, and the order is cut into shards. Each shard has a BM25
inverted index over token ids, which weighs terms by their frequency in the whole corpus. A
seed document opens a window; the index returns the unused documents most like it, which
fill the window in that order. A document that does not fit whole is cut and goes on in the
next window, so that only the end of a task's documents leaves room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlkit.llm.encoding import encoder, slices, tokenizer_file
from crawlkit.llm.text import stored
from crawlkit.workers import ship

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Bm25:
    """An inverted index of token-id counts that scores all its documents for a query document.

    ``idf`` holds the weight of every token id.
    """

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, query_terms: int, k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(len(documents)), sizes)
        pairs, tf = np.unique((np.concatenate(documents).astype(np.int64) << 32) | owner, return_counts=True)
        term, self.doc = pairs >> 32, pairs & 0xFFFFFFFF
        self.terms, self.first, df = np.unique(term, return_index=True, return_counts=True)
        self.last = self.first + df
        at = np.searchsorted(self.terms, term)
        norm = k1 * (1 - b + b * sizes / max(1.0, sizes.mean()))
        self.weight = idf[term] * tf * (k1 + 1) / (tf + norm[self.doc])
        by_doc = np.lexsort((-self.weight, self.doc))
        bounds = np.searchsorted(self.doc[by_doc], np.arange(len(documents) + 1))
        self.query = [at[by_doc[s:min(e, s + query_terms)]] for s, e in zip(bounds[:-1], bounds[1:])]

    def scores(self, document: int) -> np.ndarray:
        """Scores of all documents for the most telling terms of ``document``."""
        spans = [slice(self.first[t], self.last[t]) for t in self.query[document]]
        return np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), len(self.query))


def term_weights(documents_with: np.ndarray, documents: int) -> np.ndarray:
    """The BM25 weight of each token id, from the number of documents that have it."""
    return np.log1p((documents - documents_with + 0.5) / (documents_with + 0.5))


def fill_order(documents: list[np.ndarray], idf: np.ndarray, window: int, query_terms: int) -> list[int]:
    """All documents in the order in which they fill the windows, starting with the first."""
    index, unused, order = Bm25(documents, idf, query_terms), np.ones(len(documents), bool), []
    seed, filled = 0, 0
    while True:
        unused[seed] = False
        order.append(seed)
        filled += len(documents[seed])
        if filled < window:
            wanted = np.where(unused, index.scores(seed), -1.0)
            near = np.argsort(-wanted, kind="stable")[:int(unused.sum())]
            for neighbour in near:
                unused[neighbour] = False
                order.append(int(neighbour))
                filled += len(documents[neighbour])
                if filled >= window:
                    break
        filled %= window
        left = np.flatnonzero(unused)
        if not len(left):
            return order
        seed = int(left[0])


def cut(lengths: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents laid end to end.

    Sequences have ``window`` ids; what is left at the end is cut into powers of two.
    """
    total = int(lengths.sum())
    rest = total % window
    sizes = [window] * (total // window) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    ends, document, begun = np.cumsum(lengths), 0, 0
    at = 0
    for sequence, size in enumerate(sizes):
        end, offset = at + size, 0
        while at < end:
            step = min(end, int(ends[document])) - at
            yield document, at - begun, step, sequence, offset
            at, offset = at + step, offset + step
            if at == ends[document]:
                document, begun = document + 1, at


def telling_terms(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two largest different token ids of each document, which has at least one.

    A byte-pair vocabulary is numbered by frequency, so these are a document's rarest terms.
    """
    starts = ends[:-1]
    first = np.maximum.reduceat(ids, starts)
    return first, np.maximum.reduceat(np.where(ids == np.repeat(first, np.diff(ends)), 0, ids), starts)


def pack(documents: DataFrame, definition: str, window: int = 4096, end_id: int = 2,
         shard_documents: int = 2000, query_terms: int = 32) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` ids (a power of two).

    Every id of every document, its ``end_id`` included, lies in exactly one piece. A null
    text has only that id. Rows of one ``doc_id`` are packed separately. Shards hold
    ``shard_documents`` documents each, however many there are.
    """
    ship()
    vocabulary = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32
    fields = "doc_id long, first int, second int, ids binary, documents_with array<int>"
    names = [f.split()[0] for f in fields.split(", ")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, counts = encoder(definition, end_id), np.zeros(vocabulary, np.int32)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                ids, ends = encode_texts(texts)
                distinct = np.unique(np.repeat(np.arange(len(texts)), np.diff(ends)) * vocabulary + ids)
                counts += np.bincount(distinct % vocabulary, minlength=vocabulary).astype(np.int32)
                found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends * kind().itemsize), pa.py_buffer(ids.astype(kind))])
                terms = [pa.array(t.astype(np.int32)) for t in telling_terms(ids, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *terms, found.cast(pa.binary()), pa.nulls(len(texts), pa.list_(pa.int32()))], names)
                at += len(texts)
        # A task's last row has no document but the number of its documents with each term.
        yield pa.RecordBatch.from_arrays([pa.nulls(1, t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.binary())] + [pa.array([counts], pa.list_(pa.int32()))], names)

    rows = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, fields))
    texts = rows.filter("ids IS NOT NULL").select("doc_id", "first", "second", "ids")
    frequencies = (rows.filter("documents_with IS NOT NULL").select(F.posexplode("documents_with").alias("term", "n")).filter("n > 0")
                   .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    documents_with, total = np.zeros(vocabulary), texts.count()
    documents_with[frequencies["term"]] = frequencies["n"]
    idf = term_weights(documents_with, total)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += batch.num_rows
            while size >= shard_documents or batch is None and size:
                table = pa.Table.from_batches(held)
                shard, rest = table.slice(0, shard_documents), table.slice(shard_documents)
                held, size = rest.to_batches(), rest.num_rows
                yield placed(shard, sequence)
                sequence += 1 + shard["ids"].nbytes // (window * kind().itemsize) + window.bit_length()

    def placed(shard: pa.Table, sequence: int) -> pa.RecordBatch:
        ids = [np.frombuffer(x.as_buffer(), kind).astype("<u4") for x in shard["ids"].combine_chunks()]
        order = fill_order(ids, idf, window, query_terms)
        rows = [(order[d], start, length, zlib.crc32(ids[order[d]][start:start + length]), len(ids[order[d]]), sequence + s, offset)
                for d, start, length, s, offset in cut(np.array([len(ids[d]) for d in order]), window)]
        columns = [pa.array(np.array(c, np.int64)) for c in zip(*rows)]
        return pa.RecordBatch.from_arrays([shard["doc_id"].combine_chunks().take(columns[0]), *columns[1:]], names=[c.split()[0] for c in PIECES.split(", ")])

    tasks = max(1, -(-total // (4 * shard_documents)))
    in_order = texts.repartitionByRange(tasks, "first", "second", "doc_id").sortWithinPartitions("first", "second", "doc_id")
    return in_order.select("doc_id", "ids").mapInArrow(packed, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token id of every document lies in the training sequences."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
