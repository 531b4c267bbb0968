"""Operators on words and lines against plain Python versions, on made-up texts with odd rows."""

import hashlib
import re
import textwrap
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crawlkit.llm import decontaminate, licenses, lines, quality

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = [f"word{i % 97} the{i % 7} café{i % 13}" for i in range(400)]

TEXTS = {
    1: None,
    2: "",
    3: " \n\t\n",
    4: " ".join(PROSE),
    5: "x " + " ".join(PROSE[20:31]) + " y\nShared LINE\n end",
    6: "shared line \n" + " ".join(PROSE[:5]),
    7: " ".join(PROSE[300:306]) + "\nReleased under the MIT License.\nApache\nlicense, version\n",
    8: "GNU general-PUBLIC license; gnu General Public License\nLicensed under CC BY-NC 4.0.",
    9: "a b c d e a b c d e " * 30,
    10: "### $$$ %%% &&& <<< >>> ||| *** ### $$$ %%% &&&",
    11: "İstanbul ŞİŞLİ ÉCOLE tab nbsp " * 4,
    12: ("long " + "word " * 3 + "\n") * 3000,
}


def frame(spark, texts, *more):
    """Documents with columns whose names the operators also use inside."""
    rows = [(i, t, "kept", 0, -1.0) for i, t in [*texts.items(), *more]]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, n_words int, pos double")


def by_id(df):
    rows = defaultdict(list)
    for row in df.collect():
        rows[row.doc_id].append(row)
    return rows


def terms(text):
    return TERM.findall((text or "").translate(LOW))


def test_contamination_counts_words_in_item_windows(spark):
    items = {1: " ".join(PROSE[20:30]), 2: " ".join(PROSE[20:30]).upper(), 3: "end", 4: None, 5: "...", 6: "never seen here at all"}
    windows = defaultdict(set)
    for item, text in items.items():
        words = terms(text)
        for k in range(max(1, len(words) - 12)):
            if words:
                windows[tuple(words[k:k + 13])].add(str(item))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = frame(spark, TEXTS, (5, TEXTS[5]), (None, "end"))
    got = by_id(decontaminate.contamination(docs, benchmark))
    assert len(got[5]) == 2 and len(got[None]) == 1
    for doc, text in TEXTS.items():
        words, hit, found = terms(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words)):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        row = got[doc][0]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(found)), doc
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_proximity_matches_allow_shifted_and_missing_words(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "zero one two three FOUR extra five six seven eight nine ten"), (2, "ten nine eight"), (3, "one two")], "doc_id long, text string")
    wanted = decontaminate.phrases(items)
    vocab = decontaminate.vocabulary(wanted)
    index = decontaminate.build_index(docs, vocab)
    assert decontaminate.find(index, wanted, vocab).count() == 0
    near = decontaminate.find(index, wanted, vocab, slop=1, share=0.8)
    assert {r.doc_id for r in near.collect()} == {1}


def test_no_items_or_documents(spark):
    docs = frame(spark, TEXTS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs, items).filter("contaminated").count() == 0
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
    assert lines.drop_common_lines(docs.limit(0)).count() == 0
    assert quality.judge(docs.limit(0)).count() == 0
    assert licenses.scan(docs.limit(0)).count() == 0


@pytest.mark.parametrize("keep_one", [False, True])
def test_common_lines_go(spark, keep_one):
    texts = {**TEXTS, **{20 + i: f"  Shared Line\nown {i}\n\nsecond" for i in range(9)}}
    docs = frame(spark, texts, (20, texts[20]))
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOW)
    held = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    got = by_id(lines.drop_common_lines(docs, min_docs=9, keep_one=keep_one))
    assert len(got[20]) == 2 and got[4][0].label == "kept"
    keepers = Counter()
    for doc, text in texts.items():
        every = (text or "").split("\n")
        row = got[doc][0]
        assert row.n_lines == len(every)
        if keep_one:
            keepers.update({key(line) for line in row.text.split("\n")})
        else:
            assert row.text == "\n".join(line for line in every if not key(line) or len(held[key(line)]) < 9), doc
    if keep_one:
        assert keepers["shared line"] == keepers["second"] == 1


def test_runs_are_merged_by_level(spark):
    places = spark.createDataFrame([(d, 0, h, h) for d in range(8) for h in (1, d % 2)], "doc_id long, pos int, h1 long, h2 long")
    runs = lines.LineRuns(min_docs=4)
    for d in range(8):
        runs.add(places.filter(F.col("doc_id") == d))
    assert [len(level) for level in runs.levels] == [0, 0, 0, 1]
    assert {r.h1 for r in runs.common().collect()} == {0, 1}


def test_quality_measures_and_rules(spark):
    got = by_id(quality.judge(frame(spark, TEXTS, (4, TEXTS[4]), (None, TEXTS[4]))))
    assert len(got[4]) == 2 and got[None][0].kept
    for doc, text in TEXTS.items():
        text, repeated, seen, again = text or "", set(), set(), 0
        words = TOKEN.findall(text)
        counts = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        for i in range(len(words) - 4):
            if counts[tuple(words[i:i + 5])] > 1:
                repeated.update(range(i, i + 5))
        for line in text.split("\n"):
            if TOKEN.search(line):
                again += line in seen
                seen.add(line)
        row = got[doc][0]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))), doc
        assert (row.n_dup_lines, row.n_repeat_words) == (again, len(repeated)), doc
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert got[4][0].kept and not got[10][0].kept


def test_clean_prose_without_spaces_is_kept(spark):
    letters = {1: [0x4E00 + 37 * i for i in range(400)], 2: [0x0E01 + i * i % 46 for i in range(400)], 3: [0x3042 + 2 * (i * i % 37) for i in range(400)]}
    texts = {i: "".join(map(chr, codes)) for i, codes in letters.items()}
    texts |= {10 + i: "\n".join(t[k:k + 33] + "。" for k in range(0, 396, 33)) for i, t in texts.items()}
    texts |= {20: "x" * 400, 21: " ".join("abcdefghij" * 4 + str(i) for i in range(20)), 22: "好"}
    got = by_id(quality.judge(frame(spark, texts), unspaced_words=True))
    assert {i for i in texts if got[i][0].kept} == {1, 2, 3, 11, 12, 13}
    assert by_id(quality.judge(frame(spark, texts)))[1][0].base_failed


def test_rule_order_follows_rejections_per_second(spark):
    sample = spark.range(50)
    rules = [quality.Rule("never", F.lit(False)), quality.Rule("always", F.lit(True))]
    assert [r.name for r in quality.order_rules(sample, rules)] == ["always", "never"]
    texts = spark.createDataFrame([("word and word " * 2000,)] * 300, "text string")
    rules = [quality.Rule("slow", F.regexp_count("text", F.lit(r"(\w+ )+?and")) > 0), quality.Rule("quick", F.length("text") > 0)]
    assert [r.name for r in quality.order_rules(texts, rules)] == ["quick", "slow"]


def test_license_phrases_and_notices(spark):
    got = by_id(licenses.scan(frame(spark, TEXTS, (8, TEXTS[8]), (None, "all rights reserved"))))
    assert len(got[8]) == 2
    for doc, text in TEXTS.items():
        words = terms(text)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        row = got[doc][0]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), sorted({label for _, label in places})), doc
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(row.base_labels) <= set(row.labels) and 0 <= row.score <= 1
    assert got[8][0].labels == ["cc-by", "cc-by-nc", "gpl"] and got[7][0].labels == ["apache", "mit"]


def test_matching_blocks_equal_counting_all_pairs(spark):
    notices = spark.createDataFrame(licenses.NOTICES, "label string, text string")
    texts = {i: "\n".join([a[1][: 30 + 7 * i], b[1].upper() + " and more words", "by the way"]) for i, (a, b) in enumerate(zip(licenses.NOTICES, licenses.NOTICES[1:]))}
    want = set()
    for doc, text in texts.items():
        for block, line in enumerate(text.split("\n")):
            for label, notice in licenses.NOTICES:
                need = set(terms(notice))
                if len(need & set(terms(line))) >= 0.9 * len(need):
                    want.add((doc, block, label))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {(r.doc_id, r.block, r.label) for r in licenses.matching_blocks(docs, notices).collect()} == want


def test_wrapped_notices_are_found(spark):
    notices = dict(reversed(licenses.NOTICES))
    texts = {label: "int x;\n" + "".join(f" * {line}\n" for line in textwrap.wrap(notice, 40)) + "int y;" for label, notice in notices.items()}
    texts["none"] = "all " + "word " * 30 + "rights " + "word " * 30 + "reserved"
    ids = dict(enumerate(texts))
    docs = frame(spark, {i: texts[label] for i, label in ids.items()}, (99, "all rights"), (99, "reserved"))
    got = by_id(licenses.scan(docs))
    for i, label in ids.items():
        assert (label in got[i][0].labels) == (label != "none"), label
        assert (got[i][0].score == 1) == (label != "none")
    assert got[99][0].labels == []


def test_digest_of_kept_text_is_over_utf8(spark):
    row = lines.drop_common_lines(frame(spark, {1: "é\nb"})).select(F.sha2("text", 256).alias("s")).first()
    assert row.s == hashlib.sha256("é\nb".encode()).hexdigest()
