"""Main text of web pages by wrapper induction.

Pages of one host share a few layouts. Each page's tree is aligned with the outline of a page
of its layout; an outline node whose text is the same on most of the layout's different pages
is template, and the varying slots are content.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm import dom
from crawlkit.llm.text import stored
from crawlkit.operators.common import broadcast_if_small
from crawlkit.workers import ship


def host(url: Column) -> Column:
    """Host of an absolute URL in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _broadcast_if_light(df: DataFrame, text: str, most: int = 8_000_000) -> DataFrame:
    """``broadcast(df)`` if its column ``text`` has at most ``most`` characters in all."""
    return F.broadcast(df) if (df.agg(F.sum(F.length(text))).first()[0] or 0) <= most else df


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _outlines(pages: DataFrame) -> DataFrame:
    """``host``, ``outlines``: a JSON list of the host's layouts, the most common one first.

    Each has the outline of its page with the smallest ``page_id``. Pages without text have
    no layout. Layouts of a single page are left out unless the host has no other.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, page_id, page in zip(*(c.to_pylist() for c in batch.columns)):
                tree = dom.parse(page or "")
                if next(dom.blocks(tree), None):
                    found.append((name, page_id, _hash(tree.layout()), json.dumps(dom.outline(tree))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [pa.string(), batch.column(1).type, pa.int64(), pa.string()])],
                                                 ["host", "page_id", "layout", "outline"])

    kind = dict(pages.dtypes)["page_id"]
    found = pages.filter("host != ''").select("host", "page_id", "html").mapInArrow(rows, f"host string, page_id {kind}, layout long, outline string")
    layouts = found.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("pages"), F.min(F.struct("page_id", "outline"))["outline"].alias("outline"))
    ranked = F.sort_array(F.collect_list(F.struct("pages", "layout", "outline")), asc=False)
    common = F.filter("layouts", lambda x, i: (i == 0) | (x["pages"] > 1))
    return stored(layouts.groupBy("host").agg(ranked.alias("layouts")).select("host", F.to_json(common).alias("outlines")))


def _layouts(outlines: str) -> dict[int, list]:
    return {x["layout"]: json.loads(x["outline"]) for x in json.loads(outlines)}


def _align(tree: dom.Node, layouts: dict[int, list]) -> int:
    """Aligns a page with the outline of its layout, or else of the host's most common one, and returns which."""
    own = _hash(tree.layout())
    layout = own if own in layouts else next(iter(layouts))
    dom.align(tree, layouts[layout])
    return layout


def _slots(pages: DataFrame) -> DataFrame:
    """``host``, ``layout``, ``page`` (hash of its main text), ``node``, ``text`` (hash), ``inside`` (an article) of every aligned node with text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts = functools.lru_cache(256)(_layouts)
        for batch in batches:
            out = set()
            for name, page, outlines in zip(*(c.to_pylist() for c in batch.columns)):
                tree = dom.parse(page or "")
                layout = _align(tree, layouts(outlines))
                whole = _hash("\n".join(dom.texts(tree)))
                out |= {(name, layout, whole, node, _hash(text), inside) for node, text, inside in dom.blocks(tree) if node >= 0}
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_()])],
                                                 ["host", "layout", "page", "node", "text", "inside"])

    return pages.select("host", "html", "outlines").mapInArrow(rows, "host string, layout long, page long, node int, text long, inside boolean")


def extract(pages: DataFrame, constant: float = 0.5, min_pages: int = 2, min_article_pages: int = 10) -> DataFrame:
    """``page_id``, ``url``, ``text`` of every page row.

    The text has the page's blocks in order, joined by an empty line, without template texts
    and without parts beside the article whose tag or names mark them as menu, header,
    footer, sidebar, notice, advert, form or comments. A text is template if it stands in the
    same node on over ``constant`` of the different pages of a layout, ``min_pages`` at
    least; pages with equal main text count once. In an ``article`` or ``main`` element it
    takes ``min_article_pages``, as two articles may well share a paragraph. Titles of parts that
    differ stay, however many articles have them. Null pages have an empty text; pages
    without a host are read without a template.
    """
    ship()
    named = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    outlines = _broadcast_if_light(_outlines(named), "outlines")
    slots = stored(_slots(named.join(outlines, "host")).distinct())
    totals = slots.select("host", "layout", "page").distinct().groupBy("host", "layout").agg(F.count(F.lit(1)).alias("pages"))
    template = (slots.groupBy("host", "layout", "node", "text", "inside").agg(F.count(F.lit(1)).alias("n")).join(broadcast_if_small(totals), ["host", "layout"])
                .filter((F.col("n") >= F.when(F.col("inside"), min_article_pages).otherwise(min_pages)) & (F.col("n") > constant * F.col("pages")))
                .groupBy("host").agg(F.collect_set(F.concat_ws(" ", "layout", "node", "text")).alias("template")))
    wrappers = _broadcast_if_light(stored(outlines.join(template, "host", "left")), "outlines")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts = functools.lru_cache(256)(_layouts)
        for batch in batches:
            found = []
            for page, outlines, template in zip(*(batch[c].to_pylist() for c in ("html", "outlines", "template"))):
                tree, known = dom.parse(page or ""), set(template or ())
                layout = _align(tree, layouts(outlines)) if known else 0
                found.append("\n\n".join(dom.texts(tree, lambda node, text: bool(known) and f"{layout} {node} {_hash(text)}" in known)))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)
    return (named.join(wrappers, "host", "left").select("page_id", "url", "html", "outlines", "template")
            .mapInArrow(rows, f"page_id {kind['page_id']}, url {kind['url']}, text string"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
