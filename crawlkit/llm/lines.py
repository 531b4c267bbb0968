"""Removal of lines that many documents share.

The lines seen so far are kept as sorted runs of (line hash, number of documents), in
levels: a batch adds one run at level 0, and when a level is full its runs are merged into
one run of the next level. A line that already has enough documents in a merged run is
settled; later batches drop it by an anti-join with the runs and add only their other lines.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.text import BLANKS, ascii_lower, let, stored

KEY = ["h1", "h2"]


def split_lines(text: Column) -> Column:
    """The lines of a text, separated by line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def line_places(documents: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """``batch``, ``doc_id``, ``pos`` and 128-bit key hash of every line of ``min_chars`` or more.

    Rows of one ``doc_id`` fall into one batch, so that a repeated row counts once.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
    keys = documents.select(batch, "doc_id", F.posexplode(F.transform(split_lines(F.col("text")), line_key)).alias("pos", "key"))
    return (keys.filter(F.length("key") >= min_chars)
            .select("batch", "doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2")))


class LineRuns:
    """Levelled sorted runs of line hashes with the number of documents that hold each line."""

    def __init__(self, min_docs: int, fanout: int = 2):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, places: DataFrame) -> None:
        """Adds a batch of line places, whose documents are in no earlier batch."""
        for run in [run for level in self.levels[1:] for run in level]:
            settled = run.filter(F.col("docs") >= self.min_docs)
            places = places.join(settled.hint("merge"), KEY, "left_anti")
        counted = places.select(*KEY, "doc_id").distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("keeper"))
        self._put(counted, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY)))
        if len(self.levels[level]) == self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return functools.reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.min("keeper").alias("keeper"))

    def common(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents, each with one of these (``keeper``)."""
        return self._merged([run for level in self.levels for run in level]).filter(F.col("docs") >= self.min_docs).drop("docs")


def drop_common_lines(documents: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4,
                      keep_one: bool = False) -> DataFrame:
    """``documents`` without the lines that at least ``min_docs`` of them hold.

    Lines are equal if they differ only in white space at their ends and in the case of
    A-Z. Such a line goes from every document, or with ``keep_one`` from all but one; lines with a key under
    ``min_chars`` characters stay. The other lines are joined as they were. Adds ``n_lines``
    (before dropping) and ``n_dropped``; a null text becomes empty. Every row stays, rows
    without ``doc_id`` as one document.
    """
    places = stored(line_places(documents, min_chars, batches), "batch")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(places.filter(F.col("batch") == batch).drop("batch"))
    common = places.join(runs.common(), KEY)
    marked = (common.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")) if keep_one else F.lit(True))
              .groupBy("doc_id").agg(F.collect_set("pos").alias("drop")))
    joined = (documents.select(F.struct("*").alias("doc"))
              .join(marked, F.col("doc.doc_id").eqNullSafe(marked["doc_id"]), "left"))

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drop"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    text = F.coalesce("doc.text", F.lit(""))
    kept = F.when(F.col("drop").isNull(), text).otherwise(let(split_lines(text), without))
    added = {"n_lines": F.size(split_lines(text)).cast("long"), "n_dropped": F.coalesce(F.size("drop"), F.lit(0)).cast("long")}
    return joined.select(*[(kept if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in documents.columns if c not in added],
                         *[value.alias(name) for name, value in added.items()])


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of what stays of every document without its common lines."""
    kept = drop_common_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
