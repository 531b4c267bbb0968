"""Benchmark decontamination with a distributed positional inverted index.

The index keeps, for every document, the places of all terms that a benchmark uses. A
phrase is found by taking the places of its rarest terms, shifted by their offsets within
the phrase, and intersecting them with the places of its other terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.text import stored, terms
from crawlkit.operators.common import broadcast_if_small

#: Term id of the marker that ends each document; its place is the document's word count.
END = -1


def phrases(items: DataFrame) -> DataFrame:
    """``phrase``, ``words``, ``item_ids``: one row per different non-empty item text.

    Items with equal words are one phrase. Items without words are left out.
    """
    worded = items.select("item_id", terms(F.col("text")).alias("words")).filter(F.size("words") > 0)
    grouped = worded.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    return stored(grouped.select(F.monotonically_increasing_id().alias("phrase"), "words", "item_ids"))


def vocabulary(wanted: DataFrame) -> DataFrame:
    """``term``, ``term_id``: the different words of ``wanted.words``."""
    words = wanted.select(F.explode("words").alias("term")).distinct()
    return stored(words.select("term", F.monotonically_increasing_id().alias("term_id")))


def build_index(documents: DataFrame, vocab: DataFrame) -> DataFrame:
    """Postings ``term_id``, ``doc_id``, ``pos`` (from 0) of the vocabulary's terms.

    Each document row also yields one ``END`` posting, so documents without any term of
    the vocabulary, or without words, are in the index too. The texts are read once.
    """
    marked = vocab.unionByName(documents.sparkSession.sql(f"SELECT '' AS term, {END}L AS term_id"))
    places = documents.select("doc_id", F.posexplode(F.concat(terms(F.col("text")), F.array(F.lit("")))).alias("pos", "term"))
    return stored(places.join(broadcast_if_small(marked), "term").select("term_id", "doc_id", "pos"))


def _anchors(index: DataFrame, offsets: DataFrame, window: int) -> DataFrame:
    """For every window of every phrase, its two rarest terms and their offsets."""
    counts = index.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))
    rated = offsets.join(counts, "term_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    first = F.greatest(F.lit(0), F.col("off") - window + 1)
    last = F.least(F.col("off"), F.greatest(F.lit(0), F.col("length") - window))
    rarest = F.sort_array(F.collect_list(F.struct("n", "off", "term_id")))
    return (rated.withColumn("start", F.explode(F.sequence(first, last)))
            .groupBy("phrase", "start").agg(rarest.alias("r"))
            .filter(F.col("r")[0]["n"] > 0)
            .withColumn("second", F.coalesce(F.get("r", F.lit(1)), F.col("r")[0]))
            .select("phrase", F.col("r")[0]["term_id"].alias("term_id"), F.col("r")[0]["off"].alias("off"),
                    F.col("second")["term_id"].alias("term2"), F.col("second")["off"].alias("off2"))
            .distinct())


def find(index: DataFrame, wanted: DataFrame, vocab: DataFrame, window: int = 13, slop: int = 0,
         share: float = 1.0) -> DataFrame:
    """Places where windows of phrases occur: ``phrase``, ``doc_id``, ``diagonal``, ``pos``.

    A window is ``window`` consecutive words of a phrase, or all words of a shorter one;
    ``diagonal`` is where the phrase's first word stands or would stand. With the defaults
    a row is a document word inside an exact occurrence of a window. With ``slop`` the
    matches are those by proximity: each term may stand up to ``slop`` words off its
    place, and at least ``share`` of the words of a window must be there.
    """
    offsets = stored(wanted.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("off", "term"))
                     .join(vocab, "term").select("phrase", "length", "off", "term_id"))
    anchors = stored(_anchors(index, offsets, window))
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))

    def shifted(df: DataFrame, pos) -> DataFrame:
        return df.withColumn("pos", pos) if not slop else df.withColumn("_s", shifts).withColumn("pos", pos + F.col("_s"))

    second = index.join(broadcast_if_small(anchors.select(F.col("term2").alias("term_id")).distinct()), "term_id", "left_semi")
    started = (index.join(broadcast_if_small(anchors), "term_id")
               .select("phrase", "doc_id", (F.col("pos") - F.col("off")).alias("diagonal"), F.col("term2").alias("term_id"), "off2"))
    aligned = stored(shifted(started, F.col("diagonal") + F.col("off2")).join(second, ["doc_id", "pos", "term_id"], "left_semi")
                     .select("phrase", "doc_id", "diagonal").distinct())

    touched = index.join(broadcast_if_small(aligned.select("doc_id").distinct()), "doc_id", "left_semi")
    expected = aligned.join(broadcast_if_small(offsets), "phrase")
    there = (shifted(expected, F.col("diagonal") + F.col("off")).join(touched, ["doc_id", "pos", "term_id"], "left_semi")
             .select("phrase", "doc_id", "diagonal", "length", "off", "pos").distinct())
    needed = F.least(F.lit(window), F.col("length"))
    if not slop:
        line = Window.partitionBy("phrase", "doc_id", "diagonal")
        runs = there.withColumn("run", F.col("off") - F.row_number().over(line.orderBy("off")))
        long = runs.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("phrase", "doc_id", "diagonal", "run")))
        return long.filter(F.col("n") >= needed).select("phrase", "doc_id", "diagonal", "pos")
    near = Window.partitionBy("phrase", "doc_id", "diagonal").orderBy("off").rangeBetween(0, window - 1)
    return (there.withColumn("n", F.size(F.collect_set("off").over(near)))
            .filter(F.col("n") >= F.ceil(needed * F.lit(share))).select("phrase", "doc_id", "diagonal", "pos"))


def contamination(documents: DataFrame, items: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """How much of each document stands in a benchmark: one row per document row.

    ``n_hit`` counts the document's words inside any occurrence of a window of an item,
    ``n_items`` the items with such a window, and ``item_ids`` lists them, sorted as
    strings. A document is ``contaminated`` if ``share`` times its hit words reach its
    word count. Null and empty texts have no words and are clean. Other columns of
    ``documents`` are ignored.
    """
    wanted = phrases(items)
    vocab = vocabulary(wanted)
    index = build_index(documents, vocab)
    found = stored(find(index, wanted, vocab, window))
    hits = found.groupBy("doc_id", "pos").agg(F.lit(1)).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    sources = (found.select("doc_id", "phrase").distinct().join(wanted.select("phrase", "item_ids"), "phrase")
               .select("doc_id", F.explode(F.col("item_ids").cast("array<string>")).alias("item"))
               .groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (index.filter(F.col("term_id") == END).select("doc_id", F.col("pos").cast("long").alias("n_words"))
            .join(hits, "doc_id", "left").join(sources, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark items, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
