"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder), where ``docs`` is what the stage before
kept and ``folder`` holds the other tables. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm import decontaminate, lines, near_duplicates, packing, quality
from crawlkit.llm.encoding import tokenizer_file
from crawlkit.llm.text import stored
from crawlkit.operators.common import broadcast_if_small


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``rejected``."""
    return docs.join(broadcast_if_small(stored(rejected.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that fail a quality rule."""
    return quality.judge(docs, unspaced_words=True).filter("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves lines that ten or more documents share in one of them only; documents left empty go.

    Keeping one copy saves the text of documents that were stored ten times or more.
    """
    cleaned = lines.drop_common_lines(docs, keep_one=True)
    changed = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumns(changed).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that hold text of the benchmark."""
    return _without(docs, decontaminate.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the token ids of the remaining documents in training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line removal", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
