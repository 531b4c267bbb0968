"""Helpers shared by the operators: checked broadcasts, deduplication and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit import settings
from crawlkit.functions import fingerprint
from crawlkit.schemas import RESPONSES


def broadcast_if_small(df: DataFrame, max_rows: int = settings.BROADCAST_MAX_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    Without ``known_rows`` the rows are counted, which is an action; callers pass small
    derived tables (tokens, per-token aggregates) and persist them first when reused.
    """
    rows = df.count() if known_rows is None else known_rows
    return F.broadcast(df) if rows <= max_rows else df


def response_fingerprint(df: DataFrame) -> Column:
    """Fingerprint of a whole response row, over every declared response column."""
    return fingerprint(*[F.col(f.name) for f in RESPONSES.fields])


def distinct_attempts(responses: DataFrame, *cols) -> DataFrame:
    """One row per distinct response row, projected to ``cols``.

    Exact repeats (equal in every column, NULL equal to NULL) collapse into one row.
    The projection is computed before the shuffle and the dropped columns travel only
    as a fingerprint, so long bodies never cross the network.
    """
    projected = [c if isinstance(c, Column) else F.col(c) for c in cols]
    return (responses.select(*projected, response_fingerprint(responses).alias("_fp"))
            .dropDuplicates()
            .drop("_fp"))


def up_to_cut_off(df: DataFrame, order_col: str, limit: int, few: int = settings.TOP_K_FEW_ROWS,
                  sample: int = 10_000, small: int = 1_000) -> DataFrame:
    """``df`` without most rows that cannot be among the first ``limit`` by ``order_col``.

    About ``sample`` values tell where the cut-off lies, somewhat behind the last wanted
    row. An exact count then confirms that enough rows remain; if not, all rows stay.
    Inputs of up to ``few`` rows, or not much over ``limit``, are returned as they are, and
    so are all inputs for a ``limit`` of up to ``small`` rows, which any task can rank.
    """
    if limit <= small:
        return df
    rows = df.count()
    if rows <= max(few, 2 * limit):
        return df
    drawn = df.select(order_col).filter(F.col(order_col).isNotNull()).sample(min(1.0, sample / rows), seed=1)
    values = sorted(r[0] for r in drawn.collect())
    expected = len(values) * limit / rows
    place = int(expected + 5 * expected ** 0.5 + 5)
    if place >= len(values):
        return df
    head = df.filter(F.col(order_col).isNull() | (F.col(order_col) <= F.lit(values[place])))
    return head if head.count() >= limit else df


def number_rows(df: DataFrame, order_col: str, limit: int | None = None,
                rank_col: str = "rn", local_max: int = settings.LOCAL_RANK_MAX_ROWS) -> DataFrame:
    """Gap-free global rank from 1 in binary order of the distinct values of ``order_col``.

    With ``limit`` only ranks up to ``limit`` are kept. A limit of at most ``local_max``
    rows is taken as a top-k and ranked in one task, which gets little more than ``limit``
    rows, as most others are left out before any row moves. Larger inputs are range-partitioned and checkpointed; each partition's
    row count is collected and its running offset added to the position within the
    partition, so no task ever holds more than one range.
    """
    if limit is not None and limit <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(0).cast("long"))
    if limit is not None and limit <= local_max:
        top = up_to_cut_off(df, order_col, limit).orderBy(F.col(order_col).asc()).limit(limit)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(order_col)).cast("long"))
    from crawlkit.sources.store import work_root
    spark = df.sparkSession
    work_root(spark)
    if limit is not None:
        df = up_to_cut_off(df, order_col, limit)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (df.repartitionByRange(parts, F.col(order_col))
              .sortWithinPartitions(order_col)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(
                  F.spark_partition_id().cast("long"), 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = {r["_pid"]: r["n"] for r in
              ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offset, offsets = 0, []
    for pid in sorted(counts):
        offsets.append((pid, offset))
        offset += counts[pid]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    ranked = (ranged.join(F.broadcast(offset_df), "_pid")
              .withColumn(rank_col, F.col("_off") + F.col("_pos") + F.lit(1))
              .drop("_pid", "_pos", "_off"))
    if limit is not None:
        ranked = ranked.filter(F.col(rank_col) <= limit)
    return ranked


def distinct_rows(df: DataFrame, schema, *cols) -> DataFrame:
    """One row per distinct row of a table with ``schema``, projected to ``cols``."""
    projected = [c if isinstance(c, Column) else F.col(c) for c in cols]
    fp = fingerprint(*[F.col(f.name) for f in schema.fields])
    return df.select(*projected, fp.alias("_fp")).dropDuplicates().drop("_fp")


def with_previous(df: DataFrame, key: str, time_col: str, order_cols, carry: dict,
                  prefix: str = "prev_") -> DataFrame:
    """Adds, for each row, columns of the previous row of the same ``key``.

    Rows are ordered by ``order_cols`` (the first being the timestamp ``time_col``).
    Windows run per key and UTC hour, so a key with a large share of the rows is spread
    over many tasks; the first row of each hour takes the last row of the key's previous
    non-empty hour, found from a small per-hour aggregate. ``carry`` maps output names
    (after ``prefix``) to the column names whose previous values are wanted.
    """
    from crawlkit.functions import utc_trunc
    names = list(carry.values())
    ordered = [F.col(c) for c in order_cols]
    tagged = df.withColumn("_bucket", utc_trunc(F.col(time_col), "hour"))
    w = Window.partitionBy(key, "_bucket").orderBy(*ordered)
    prev_struct = F.struct(*[F.col(c).alias(c) for c in names])
    tagged = tagged.withColumn("_prev", F.lag(prev_struct).over(w))
    last = (tagged.groupBy(key, "_bucket")
            .agg(F.max(F.struct(*ordered, *[F.col(c).alias("_v_" + c) for c in names])).alias("_last")))
    carried = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
    carried = carried.select(key, "_bucket", F.struct(
        *[F.col("_carry")["_v_" + c].alias(c) for c in names]).alias("_carry"),
        F.col("_carry").isNull().alias("_first_bucket"))
    joined = tagged.join(carried, [key, "_bucket"], "left")
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev")).when(
        ~F.col("_first_bucket"), F.col("_carry"))
    out = joined.withColumn("_p", prev)
    for name, c in carry.items():
        out = out.withColumn(prefix + name, F.col("_p")[c])
    return out.drop("_bucket", "_prev", "_carry", "_first_bucket", "_p")


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    fractions: dict[str, tuple[int, int]], bucket_width: float = 1.0) -> DataFrame:
    """Exact nearest-rank quantiles per group, with ``n`` and ``max_value``.

    Quantile ``num/den`` is the ``ceil(num * n / den)``-th smallest value (integer
    arithmetic). Values are counted per fixed-width bucket; running bucket counts,
    whose size depends on the value range and not on the row count, locate the bucket
    of each wanted rank, and only the rows of those buckets are ranked.
    """
    vals = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("_v").alias("max_value"))
    wanted = sizes.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_q"),
                 F.expr(f"({int(num)} * n + {int(den)} - 1) div {int(den)}").alias("_rank"))
        for name, (num, den) in fractions.items()])).alias("_t")).select(*keys, "_t._q", "_t._rank")
    hist = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = hist.withColumn("_cum", F.sum("_c").over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    located = (wanted.join(running, keys)
               .filter((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
               .select(*keys, "_q", "_b", (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_k")))
    targets = located.select(*keys, "_b").distinct()
    ranked = (vals.join(targets, keys + ["_b"], "left_semi")
              .withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_b").orderBy("_v"))))
    picked = ranked.join(located, keys + ["_b"]).filter(F.col("_r") == F.col("_k"))
    wide = picked.groupBy(*keys).pivot("_q", list(fractions)).agg(F.first("_v"))
    return sizes.join(wide, keys, "left")


def top_k_per_group(df: DataFrame, group: str, order_cols, k: int, salt_cols: list[str],
                    rank_col: str = "rank", salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, ranked from 1.

    Two stages: rows are first ranked within ``(group, salt)`` sub-groups, keeping at
    most ``k`` per sub-group, then the survivors (at most ``salts x k`` per group) are
    ranked per group. A group holding a large share of the rows is spread over
    ``salts`` tasks in the first stage, by a hash of ``salt_cols``. ``order_cols`` must
    order the rows of a group totally.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
    staged = df.withColumn("_salt", salt)
    first = staged.withColumn("_r1", F.row_number().over(
        Window.partitionBy(group, "_salt").orderBy(*order_cols))).filter(F.col("_r1") <= k)
    return (first.withColumn(rank_col, F.row_number().over(
        Window.partitionBy(group).orderBy(*order_cols)))
            .filter(F.col(rank_col) <= k).drop("_salt", "_r1"))
