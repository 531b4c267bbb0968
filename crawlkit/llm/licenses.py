"""License scan: which license notices stand in a text.

Notices are found by an exact set-similarity join of text blocks with notice templates. The
blocks are overlapping runs of words, so a notice may be wrapped over several lines. The
tokens are ordered by how rare they are in the whole corpus; a block can only hold enough of
a template if it shares one of the template's rarest tokens (prefix filter), has enough
tokens (length filter) and has enough tokens left after the first shared one (positional
filter). The pairs that remain are counted exactly.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.text import let, stored, terms
from crawlkit.operators.common import broadcast_if_small

#: Phrases that name a license by themselves, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: One-sentence notices by label, as authors put them into files and pages.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("all-rights-reserved", "All rights reserved"),
]


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """``pos`` and ``label`` of every place in ``words`` where the words of a phrase stand in a row."""
    def places(w: Column) -> Column:
        def label(word: Column, i: Column) -> Column:
            found = F.lit(None).cast("string")
            for phrase, name in phrases.items():
                first, *rest = phrase.split()
                stands = functools.reduce(lambda so_far, k: so_far & (F.get(w, i + k + 1) == rest[k]), range(len(rest)), word == first)
                found = F.when(stands, F.lit(name)).otherwise(found)
            return found

        return F.filter(F.transform(w, lambda word, i: F.struct(i.alias("pos"), label(word, i).alias("label"))), lambda x: x["label"].isNotNull())

    return let(words, places)


def matching_blocks(documents: DataFrame, notices: DataFrame, threshold: float = 0.9, separator: str | None = "\n") -> DataFrame:
    """``doc_id``, ``block``, ``label``, ``containment`` of all blocks holding a notice.

    A block is a piece of a text between separators (a pattern); it matches if it has at
    least ``threshold`` of the different words of a notice (``label``, ``text``). Without a
    separator, blocks are overlapping runs of words across line breaks, and the words must
    stand within the length of the notice, divided by ``threshold``.
    """
    notice = terms(F.col("text"))
    worded = notices.select(F.monotonically_increasing_id().alias("template"), "label", F.array_distinct(notice).alias("words"),
                            F.ceil(F.size(notice) / F.lit(threshold)).alias("span"))
    templates = stored(worded.select("template", "label", "span", F.size("words").alias("size"), F.ceil(F.size("words") * F.lit(threshold)).alias("needed"),
                                     F.explode("words").alias("term")))
    vocab = broadcast_if_small(templates.select("term").distinct())
    documents = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    if separator is None:
        step = templates.agg(F.max("span")).first()[0] or 1
        placed = documents.select("doc_id", "row", F.posexplode(terms(F.col("text"))).alias("pos", "term"))
        first = F.floor(F.col("pos") / step)
        hits = stored(placed.join(vocab, "term")).withColumn("block", F.explode(F.array(first - 1, first))).filter("block >= 0")
    else:
        blocks = documents.select("doc_id", "row", F.posexplode(F.split(F.coalesce("text", F.lit("")), separator)).alias("block", "line"))
        placed = blocks.select("doc_id", "row", "block", F.lit(0).alias("pos"), F.explode(F.array_distinct(terms(F.col("line")))).alias("term"))
        hits = stored(placed.join(vocab, "term"))

    counts = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.struct(F.coalesce("df", F.lit(0)), F.col("term"))
    ordered = stored(templates.join(counts, "term", "left").withColumn("rarity", rarity)
                     .withColumn("rank", F.row_number().over(Window.partitionBy("template").orderBy("rarity"))))
    prefix = ordered.filter(F.col("rank") <= F.col("size") - F.col("needed") + 1)
    candidates = stored(hits.join(broadcast_if_small(prefix.select("term", "template")), "term").select("row", "block", "template").distinct())
    shared = (hits.join(broadcast_if_small(candidates), ["row", "block"])
              .join(broadcast_if_small(ordered.select("template", "term", "label", "span", "size", "needed", "rank")), ["template", "term"]))
    found = shared.groupBy("doc_id", "row", "block", "template", "label", "span", "size", "needed").agg(
        F.min("rank").alias("first"), F.sort_array(F.collect_list(F.struct("pos", "term"))).alias("places"))
    near = lambda p: F.size(F.array_distinct(F.filter("places", lambda q: (q["pos"] >= p) & (q["pos"] < p + F.col("span")))["term"]))
    return (found.filter((F.col("size") - F.col("first") + 1 >= F.col("needed")) & (F.size("places") >= F.col("needed")))
            .withColumn("common", F.array_max(F.transform(F.array_distinct("places.pos"), near))).filter("common >= needed")
            .select("doc_id", "block", "label", F.least(F.lit(1.0), F.col("common") / F.col("size")).alias("containment")))


def scan(documents: DataFrame, notices: DataFrame | None = None, phrases: dict[str, str] | None = None,
         threshold: float = 0.9) -> DataFrame:
    """License labels of every document row.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are the
    smallest and largest of them (in words, from 0; null without any) and ``base_labels``
    their labels. ``labels`` adds those of the matching notices; ``score`` is 1 for a phrase
    and else the best containment, 0 without any. Null texts have no words. Rows of one
    ``doc_id`` share the labels of their notices; a row without ``doc_id`` has none.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = documents.sparkSession.createDataFrame(NOTICES, "label string, text string") if notices is None else notices
    matched = matching_blocks(documents, notices, threshold, separator=None).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    gap = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    named = F.col("text").rlike("(?i)" + "|".join(gap.join(phrase.split()) for phrase in phrases))
    none = F.array().cast("array<struct<pos:int,label:string>>")
    words = terms(F.col("text"))
    places = documents.select("doc_id", F.size(words).cast("long").alias("n_words"),
                              F.when(named, phrase_places(words, phrases)).otherwise(none).alias("places"))
    base = F.array_sort(F.array_distinct("places.label"))
    return (places.join(broadcast_if_small(stored(matched)), "doc_id", "left")
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places.pos").cast("long").alias("first_word"), F.array_max("places.pos").cast("long").alias("last_word"),
                    base.alias("base_labels"),
                    F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, labels as comma-joined text."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
