"""Quality rules applied as a short-circuit cascade.

Each rule's time and share of rejected texts are measured on a small sample; the rules then
run in order of rejections per second, and a text that one rule rejects skips the others.
The order changes the time only, never the verdict.
"""

from __future__ import annotations

import time
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.text import BLANKS, let, tokens

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Characters of scripts that set no spaces between words, with their punctuation.
UNSPACED = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
            r"\x{3000}-\x{303F}\x{30FC}\x{FF00}-\x{FFEF}]")


def repeated_words(words: Column, n: int = WINDOW) -> Column:
    """How many words lie in ``n``-word windows that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, j: (x["h"] == F.get(s, j)["h"])
            return F.sort_array(F.array_compact(F.transform(s, lambda x, j: F.when(same(x, j + 1) | ((j > 0) & same(x, F.greatest(j - 1, F.lit(0)))), x["i"]))))

        def width(r: Column) -> Column:
            steps = F.transform(r, lambda i, j: F.least(F.lit(n), F.coalesce(F.get(r, j + 1) - i, F.lit(n))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(placed, lambda s: let(starts(s), width))

    def counted(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.xxhash64(F.slice(w, i, n)))
        return F.when(F.size(w) < 2, F.lit(0)).when(F.size(w) < n + 1, F.lit(0)).otherwise(
            let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))

    return let(words, counted)


def measures(text: Column) -> dict[str, Column]:
    """Counts over the whole text; a null text has no words, lines or symbols."""
    text = F.coalesce(text, F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = tokens(text)
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, BLANKS, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(words),
    }


class Rule(NamedTuple):
    """A reason to reject a text: ``rejects`` is true for a bad one, over ``text`` and the measures."""

    name: str
    rejects: Column


def _letters(cls: str) -> Column:
    return F.regexp_count("text", F.lit(cls))


def _exceeds_words(count: Column) -> Column:
    """True if ``count`` is over the number of words; two characters without spaces make a word.

    The characters are only counted if the white-space words are too few.
    """
    return (count > F.col("n_words")) & (count > F.col("n_words") + F.coalesce(_letters(UNSPACED), F.lit(0)) / 2)


def default_rules() -> list[Rule]:
    """Rules that clean prose in any script passes with a wide margin."""
    long_words = (F.col("word_chars") > 25 * F.col("n_words")) & (F.col("word_chars") - _letters(UNSPACED) > 25 * F.col("n_words"))
    return [
        Rule("word length", (F.col("word_chars") < 2 * F.col("n_words")) | long_words),
        Rule("symbols", _exceeds_words(3 * F.col("n_symbols"))),
        Rule("repeated lines", 10 * F.col("n_dup_lines") > 3 * F.regexp_count("text", F.lit("\n")) + 3),
        Rule("few letters", 2 * _letters(r"[\p{L}\p{M}]") < F.col("word_chars")),
        Rule("capitals", 2 * _letters(r"\p{Lu}") > F.col("word_chars")),
        Rule("cut lines", 10 * F.regexp_count("text", F.lit(r"(\.\.\.|…)\s*(\n|$)")) > 3 * F.regexp_count("text", F.lit("\n")) + 3),
        Rule("exclamation", _exceeds_words(3 * F.regexp_count("text", F.lit("!")))),
    ]


def order_rules(sample: DataFrame, rules: list[Rule], runs: int = 2) -> list[Rule]:
    """``rules`` by rejected rows of ``sample`` per second of their own running time, best first.

    A job takes time before it reads a text, so the time of a rule without any test is taken off.
    """
    def measured(rejects: Column) -> tuple[float, int]:
        times = []
        for _ in range(runs):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), rejected

    measured(F.lit(False))
    idle = measured(F.lit(False))[0]
    costs = {rule.name: measured(rule.rejects) for rule in rules}
    return sorted(rules, key=lambda r: costs[r.name][1] / max(costs[r.name][0] - idle, 1e-3), reverse=True)


def sampled(measured: DataFrame, rows: int) -> DataFrame:
    """Text and measures of up to ``rows`` rows, each with a chance of a tenth, from the first partitions that have them."""
    picked = measured.filter(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0).drop("doc_id")
    schema = pa.schema([(name, pa.string() if name == "text" else pa.int64()) for name in picked.columns])
    return measured.sparkSession.createDataFrame(pa.Table.from_pylist([r.asDict() for r in picked.take(rows)], schema))


def judge(documents: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 400,
          unspaced_words: bool = False) -> DataFrame:
    """``documents`` with the measures, ``base_failed`` and ``kept``.

    The base test fails texts under 10 words and texts with over 20 % of their words in
    repeated windows. With ``unspaced_words``, two characters of a script without spaces count
    as one of the 10 words. Texts that pass it are kept unless a rule of the cascade rejects them.
    Every row stays, repeated rows too. Columns of the added names are replaced. The rule
    order is measured on at most ``sample_rows`` rows.
    """
    rules = default_rules() if rules is None else rules
    added = {name: value.cast("long") for name, value in measures(F.col("text")).items()}
    measured = documents.withColumns(added)
    short = _exceeds_words(F.lit(9.5)) if unspaced_words else F.col("n_words") < 10
    failed = short | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    sample = sampled(measured.select("doc_id", "text", *added), sample_rows)
    verdict = F.when(failed, False)
    for rule in order_rules(sample, rules):
        verdict = verdict.when(rule.rejects, False)
    return measured.withColumns({"base_failed": failed, "kept": verdict.otherwise(True)})


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
