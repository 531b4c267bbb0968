"""The prefix trie of conversations, found without walking it.

Equal conversations collapse into one weighted sequence each. A sequence that another one
continues is no leaf; an anti join finds the others. Then every prefix of the remaining
sequences is counted with their weights: those counts are the nodes of the trie.

Turns travel as fingerprints, never as texts, and a prefix is known by the running
combination of its turns' fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.llm.text import stored
from crawlkit.workers import ship

#: The key of the root: no turn has been combined yet.
ROOT = (0, 0)


def _root() -> Column:
    return F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip("ab", ROOT)])


def prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: ``conv_id``, ``depth`` from 1, the ``key`` of the prefix that it ends, ``parent``, and sizes.

    ``chars`` is the length of the turn's text, ``upto`` that of all texts down to it. A null
    role or text is empty. Turns are ordered by ``turn``, null first; equal ones by role, then in
    a fixed order of their texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    narrow = turns.select("conv_id", "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
                          F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("print"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "print")
    down = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = narrow.withColumn("depth", F.row_number().over(order))
    for lane, name in enumerate("ab"):
        # The depth is hashed with the turn, so that the same turns in another order give another key.
        placed = placed.withColumn(name, F.expr(f"bit_xor(xxhash64({lane}, depth, print))").over(down))
    keyed = placed.withColumn("key", F.struct("a", "b"))
    return keyed.select("conv_id", F.col("depth").cast("long"), "key", F.coalesce(F.lag("key").over(order), _root()).alias("parent"),
                        "chars", F.sum("chars").over(down).alias("upto"))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per ``key``, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    Ids stream through a running digest, so that no group has to fit in memory.
    """
    ship()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"key": current, "ends_sha256": running.hexdigest()}], schema=out)

        out = pa.schema([("key", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for key, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != current:
                    if running:
                        done.append(row())
                    current, running = key, hashlib.sha256(str(conv).encode())
                else:
                    running.update(b",%d" % conv)
            yield from done
        if running:
            yield row()

    return (ends.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(digest, "key struct<a: long, b: long>, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) to whole ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists all
    ``conv_id`` values, if some have no turns. A node is named by ``conv_id``, its smallest
    member, and ``depth``. ``saved_tokens`` counts the characters that its subtree stores once
    instead of once a member; ``ends_sha256`` identifies the members that end at the node.
    Without any conversation there is no node.
    """
    walked = stored(prefixes(turns))
    length = walked.groupBy("conv_id").agg(F.max(F.struct("depth", "key", "upto")).alias("end"))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    ends = stored(ids.distinct().join(length, "conv_id", "left").select(
        "conv_id", F.coalesce("end.depth", F.lit(0)).alias("length"), F.coalesce("end.key", _root()).alias("key"),
        F.coalesce("end.upto", F.lit(0)).alias("total")))

    # Equal conversations become one sequence, which its smallest member stands for.
    sequences = ends.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"),
                                        F.first("length").alias("length"), F.first("total").alias("total"))
    steps = walked.join(sequences.drop("key"), "conv_id")
    roots = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"), _root().alias("key"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"),
                             F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("upto"), "weight", "length", "total")
    steps = stored(steps.select(*roots.columns).unionByName(roots))
    leaves = (steps.filter("depth = length").select("conv_id", "key")
              .join(steps.filter("depth < length").select("key").distinct(), "key", "left_anti").select("conv_id", F.lit(1).alias("leaf")))

    nodes = stored(steps.join(leaves, "conv_id", "left").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).cast("long").alias("n_leaves")))

    # Every node counts once below each node above it. Its smallest member stands for it, and so
    # for all nodes further down on that member's way: a sequence owns the end of its way.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"))
    begins = steps.join(owned, ["conv_id"]).filter("depth = owned").select("conv_id", "owned", (F.col("total") - F.col("upto") + F.col("chars")).alias("own"))
    below = F.col("total") - F.col("upto") + F.col("chars")
    saved = (steps.join(begins, "conv_id", "left")
             .withColumn("once", F.when(F.col("depth") >= F.col("owned"), below).otherwise(F.coalesce("own", F.lit(0))))
             .groupBy("key").agg((F.sum(F.col("weight") * below) - F.sum("once")).alias("saved_tokens")))

    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    known = stored(nodes.join(saved, "key").join(children, "key", "left").join(id_digests(ends), "key", "left"))
    above = known.filter("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
