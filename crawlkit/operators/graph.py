"""Connected groups of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.sources.store import work_root


def _hang(links: DataFrame, upwards: bool) -> DataFrame:
    """Ties each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upwards else both.filter("b < a")
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = near.join(least, "a").filter("b > a" if upwards else "b <> low").select("b", "low")
    if not upwards:
        moved = moved.unionByName(least.select(F.col("a").alias("b"), "low"))
    return moved.filter("b <> low").select(F.col("low").alias("a"), "b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """Each ``node`` of the links ``a``, ``b`` with the smallest node that it is joined to, over any number of steps.

    Links are rewired until every node hangs on the first one of its group. That takes about as
    many rounds as the logarithm of the longest path, and no round has more rows than links
    and nodes. Each round is checkpointed.
    """
    work_root(links.sparkSession)
    state, links = None, links.filter("a <> b").select("a", "b").checkpoint()
    while True:
        links = _hang(_hang(links, True), False).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a))")).first()
        if now == state:
            break
        state = now
    hanging = links.select(F.col("b").alias("node"), F.col("a").alias("group"))
    return hanging.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct())
