"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's sketch is the k smallest hashes of its word shingles. Documents with equal
shingle sets form a class with one representative. An inverted list per retained value names
the representatives that hold it. First each is compared with the smallest member of its
lists, which joins most groups; then all members of different groups are compared. Pairs pass
if their lists overlap enough and the sketch of their union estimates the similarity; the full
shingle sets then decide exactly. In a long list a few members are compared with all others
first, which joins its groups; what is still apart is compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.encoding import slices
from crawlkit.llm.shingles import shingle_sets
from crawlkit.llm.text import stored
from crawlkit.operators.common import broadcast_if_small
from crawlkit.workers import ship

SETS = "doc_id long, n_shingles long, shingles binary, lowest array<long>"


def _sets(documents: DataFrame, size: int, indexed: int = 0) -> DataFrame:
    """``doc_id``, its whole set of shingle hashes, ascending, as bytes, and the ``indexed`` smallest."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                values, offsets = shingle_sets(texts, size)
                found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets * 8), pa.py_buffer(values)])
                some = np.minimum(np.diff(offsets), indexed)
                ends = np.concatenate([[0], np.cumsum(some)])
                lowest = pa.array(values[np.repeat(offsets[:-1] - ends[:-1], some) + np.arange(ends[-1])].view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(np.diff(offsets), pa.int64()), found.cast(pa.binary()),
                                                  pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lowest)], ["doc_id", "n_shingles", "shingles", "lowest"])
                at += len(texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, SETS)


def _similar(pairs: DataFrame, threshold: float, exact: bool, k: int) -> DataFrame:
    """The pairs whose ``left`` and ``right`` hash sets, or sketches of ``k`` values, reach ``threshold``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch["left"], batch["right"]):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                twice = both[1:] == both[:-1]
                if exact:
                    common = int(twice.sum())
                    good.append(common * 100 >= round(threshold * 100) * (len(both) - common))
                else:
                    union = np.append(True, ~twice)
                    seen = np.cumsum(union)
                    depth = min(k, int(seen[-1]))
                    common = int((twice & (seen[1:] <= depth)).sum())
                    good.append(common / depth >= threshold - 5 * (threshold * (1 - threshold) / depth) ** 0.5)
            kept = pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(good, pa.bool_()))
            if len(kept):
                yield kept

    return pairs.select("a", "b", "left", "right").mapInArrow(rows, "a long, b long")


def _with_values(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    left = table.select(F.col("doc_id").alias("a"), F.col(value).alias("left"))
    right = table.select(F.col("doc_id").alias("b"), F.col(value).alias("right"))
    return pairs.join(left, "a").join(right, "b")


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node that each node of ``edges`` (``a``, ``b``) reaches.

    Every round links a node's larger neighbours, then its smaller ones, to the smallest of
    them, until nothing changes; the number of rounds grows with the logarithm of the longest path.
    """
    def measure(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = measure(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.m").alias("b")).filter("a > b").distinct())
        after = measure(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _first_pairs(lists: DataFrame, threshold: float) -> DataFrame:
    """Each representative with the smallest member of each of its lists."""
    member = F.struct("doc_id", "n_shingles", "lowest")
    centres = lists.groupBy("value").agg(F.min(member).alias("o"), F.count(F.lit(1)).alias("size")).filter("size > 1").select("value", "o")
    return lists.join(centres, "value").filter((F.col("doc_id") != F.col("o.doc_id")) & _may_match(threshold)).select(F.col("doc_id").alias("a"), F.col("o.doc_id").alias("b")).distinct()


def _mixed(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """``lists`` with each member's group as ``root``, without lists of one group only; ``size`` and ``volume`` count a list's members and their shingles."""
    grouped = lists.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    totals = grouped.groupBy("value").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("volume"), F.min("root").alias("x"), F.max("root").alias("y"))
    return grouped.join(totals.filter("x < y").drop("x", "y"), "value")


def _short_pairs(mixed: DataFrame, threshold: float, block: int) -> DataFrame:
    """All pairs of different groups within lists of up to ``block`` members."""
    short = mixed.filter(F.col("size") <= block)
    others = short.select("value", F.struct("doc_id", "n_shingles", "lowest", "root").alias("o"))
    differ = (F.col("doc_id") > F.col("o.doc_id")) & (F.col("root") != F.col("o.root"))
    return short.join(others, "value").filter(differ & _may_match(threshold)).select(F.col("doc_id").alias("a"), F.col("o.doc_id").alias("b"))


def _pivot_pairs(mixed: DataFrame, threshold: float, block: int, pivots: int = 8) -> DataFrame:
    """Each member of a list of more than ``block`` members with up to ``pivots`` members of other groups.

    Pivots have the fewest values rarer than the list's, so they are the members most like the others.
    """
    long = mixed.filter(F.col("size") > block)
    member = F.struct("doc_id", "n_shingles", "lowest", "root")
    chosen = F.array_distinct(F.array(*(F.min_by(member, F.struct("rank", F.xxhash64("doc_id", F.lit(turn)))) for turn in range(pivots))))
    others = long.groupBy("value").agg(chosen.alias("o")).select("value", F.explode("o").alias("o"))
    return long.join(others, "value").filter((F.col("root") != F.col("o.root")) & _may_match(threshold)).select(F.greatest("doc_id", "o.doc_id").alias("a"), F.least("doc_id", "o.doc_id").alias("b"))


def _crowded(lists: DataFrame, threshold: float, block: int) -> DataFrame:
    """``doc_id`` of documents that may share only long lists: several of their lowest values have one."""
    long = lists.groupBy("value").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > block).select("value")
    several = F.col("found") >= F.least(F.lit(3), F.col("held") * threshold / 2)
    return lists.join(long, "value").groupBy("doc_id").agg(F.count(F.lit(1)).alias("found"), F.first(F.size("lowest")).alias("held")).filter(several).select("doc_id")


def _rare_lists(sketches: DataFrame, threshold: float, k: int) -> DataFrame:
    """Lists of the rarest values of ``sketches``: ``doc_id``, ``n_shingles``, ``value``, ``rank``.

    Similar documents share at least ``least`` values of their sketches, so they also share
    one that is not among the ``least - 1`` most frequent of either; passages that many
    unlike documents quote are frequent and make no list here. ``rank`` counts a document's
    values from the rarest. In the list of the rarest value that two documents share, all
    rarer ones differ; members that have too many of these for the list's smallest member leave it.
    """
    each = F.expr("transform(sequence(0, cast(length(sketch) / 8 as int) - 1), i -> substring(sketch, 8 * i + 1, 8))")
    values = stored(sketches.select("doc_id", "n_shingles", F.explode(each).alias("value")))
    least = F.ceil(F.least(F.col("n_shingles") * (threshold - 1e-9), F.lit(k * max(0.0, threshold - 6 * (threshold * (1 - threshold) / k) ** 0.5))))
    rarest = Window.partitionBy("doc_id").orderBy("count", "value")
    ranked = values.join(values.groupBy("value").count(), "value").withColumn("rank", F.row_number().over(rarest))
    kept = stored(ranked.filter((F.col("count") > 1) & (F.col("rank") <= F.least(F.col("n_shingles"), F.lit(k)) - F.greatest(least, F.lit(1)) + 1)).drop("count"))
    sizes = kept.groupBy("value").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    common = (F.col("n_shingles") + F.col("low")) * (threshold / (1 + threshold) - 1e-9)
    return kept.join(sizes, "value").filter((F.col("high") > k) | (F.col("n_shingles") - F.col("rank") + 1 >= common)).select(*kept.columns)


def _long_links(mixed: DataFrame, wholes, threshold: float, block: int, members: int = 512, volume: int = 2_000_000) -> DataFrame:
    """Links between different groups within lists of more than ``block`` members.

    A list is dealt into blocks of about ``members`` documents and ``volume`` shingles. The
    list's largest group has blocks of its own, which meet only those of the other members.
    Every two blocks that meet have a task of their own, which compares whole shingle sets
    and returns one link for each two groups.
    """
    def blocks(size, shingles):
        return F.greatest(F.ceil(size / members), F.ceil(shingles / volume)).cast("int")

    long = mixed.filter(F.col("size") > block)
    groups = long.groupBy("value", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("v"))
    largest = groups.groupBy("value").agg(F.max(F.struct("n", "root", "v")).alias("main"))
    dealt = long.join(largest, "value").withColumns({
        "inner": blocks(F.col("main.n"), F.col("main.v")), "outer": blocks(F.col("size") - F.col("main.n"), F.col("volume") - F.col("main.v"))})
    place, in_main = F.xxhash64("doc_id"), F.col("root") == F.col("main.root")
    long = stored(dealt.select("value", "doc_id", "root", F.when(in_main, F.col("outer")).otherwise(F.col("outer") + F.col("inner")).alias("blocks"),
                               F.when(in_main, F.col("outer") + F.pmod(place, "inner")).otherwise(F.pmod(place, "outer")).cast("int").alias("own")))
    if long.isEmpty():
        return long.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    met = long.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        ids, roots, own = (table[name].to_numpy() for name in ("doc_id", "root", "own"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, 4096):
            some = slice(*np.searchsorted(column, [start, start + 4096]))
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[row[some], column[some] - start] = 1
            common += holds[left] @ holds[right].T
        union = sizes[left][:, None] + sizes[right] - common.astype(np.int64)
        x, y = np.nonzero((common.astype(np.int64) * 100 >= round(threshold * 100) * union) & (roots[left][:, None] != roots[right]))
        x, y = left[x], right[y]
        groups = np.stack([np.minimum(roots[x], roots[y]), np.maximum(roots[x], roots[y])], axis=1)
        one = np.unique(groups, axis=0, return_index=True)[1]
        return pa.table({"a": ids[x[one]], "b": ids[y[one]]})

    return met.join(wholes(long.select("doc_id").distinct()), "doc_id").select("value", "low", "high", "doc_id", "root", "own", "shingles").groupBy("value", "low", "high").applyInArrow(compare, "a long, b long")


def _may_match(threshold: float):
    """True if a row and its other member ``o`` have sizes and shared values that allow the similarity."""
    sizes = F.least("n_shingles", "o.n_shingles") >= F.greatest("n_shingles", "o.n_shingles") * (threshold - 1e-9)
    return sizes & (F.size(F.array_intersect("lowest", "o.lowest")) >= F.least(F.lit(3), F.size("lowest") / 2, F.size("o.lowest") / 2))


def near_duplicate_groups(documents: DataFrame, size: int = 5, threshold: float = 0.8, k: int = 64, indexed: int = 12, block: int = 32, deep: int = 512) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` of every document row.

    Documents whose sets of ``size``-word shingles have a Jaccard similarity of ``threshold``
    (in hundredths) or more are linked; ``component_id`` is the smallest ``doc_id`` that a
    document reaches over links, and only that document is ``kept``. Null and empty texts
    have no shingles and are linked with nothing. Rows of one ``doc_id`` get one component;
    a row without ``doc_id`` is kept.

    The ``indexed`` smallest values of each sketch have inverted lists: two documents at the
    threshold share none of them with a chance of ``(1 - threshold) ** indexed``. Documents
    that may meet only in lists of more than ``block`` members are compared in the lists of
    the rarest of their ``deep`` smallest values, whole sets against whole sets, unless links
    to the lists' pivots have joined their groups.
    """
    ship()
    sets = _sets(documents, size, indexed)
    whole = F.struct(F.xxhash64("shingles").alias("x"), F.xxhash64(F.lit("set"), "shingles").alias("y"), F.col("n_shingles").alias("n"))
    sketches = stored(sets.select("doc_id", "n_shingles", whole.alias("same"), F.expr(f"substring(shingles, 1, {8 * k})").alias("sketch"), "lowest"))
    full = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(full.groupBy("same").agg(F.min("doc_id").alias("first")))
    heads = stored(full.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    lists = stored(heads.select("doc_id", "n_shingles", "lowest", F.explode("lowest").alias("value")))

    def wholes(involved: DataFrame) -> DataFrame:
        return stored(_sets(documents.join(broadcast_if_small(involved), "doc_id", "left_semi"), size).dropDuplicates(["doc_id"]).select("doc_id", "shingles"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = stored(_similar(_with_values(pairs, heads, "sketch"), threshold, exact=False, k=k))
        if likely.isEmpty():
            return likely
        involved = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        return stored(_similar(_with_values(likely, wholes(involved), "shingles"), threshold, exact=True, k=k))

    links = confirmed(_first_pairs(lists, threshold))
    roots = components(links)
    crowded = stored(_crowded(lists, threshold, block))
    sketch = F.expr(f"substring(shingles, 1, {8 * deep})").alias("sketch")
    deeper = _sets(documents.join(broadcast_if_small(crowded), "doc_id", "left_semi"), size).select("doc_id", "n_shingles", sketch).dropDuplicates(["doc_id"])
    values = stored(_rare_lists(deeper, threshold, deep).join(heads.select("doc_id", "lowest"), "doc_id"))
    rare = stored(_mixed(values, roots))
    pairs = _short_pairs(_mixed(lists, roots), threshold, block).unionByName(_short_pairs(rare, threshold, block)).unionByName(_pivot_pairs(rare, threshold, block))
    roots = components(links.unionByName(confirmed(pairs.distinct())))
    rest = _long_links(_mixed(values, roots), wholes, threshold, block)
    if not rest.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(rest))

    groups = classes.join(roots.withColumnRenamed("node", "first"), "first", "left").select("same", F.coalesce("root", "first").alias("component"))
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), F.col("doc_id"))
    return (sketches.join(groups, "same", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=3, threshold=0.85)
