"""Token files, packing, near duplicates, repeated text, pages and archive records on made-up rows."""

import datetime
import os
import random
import re
import time
import unicodedata
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crawlkit.llm import dom, extraction, near_duplicates, packing, repeats, revisits, suffixes, token_files
from crawlkit.llm.encoding import Encoder, tokenizer_file, utf8
from crawlkit.llm.text import discard, stored

RANDOM = random.Random(5)
WORDS = ["the", "of", "naïve", "Straße", "don't", "x1", "42", "überall", "—", "日本語", "running", "tests,"]
LONG = " ".join(RANDOM.choices(WORDS, k=4000))
TEXTS = {
    1: None, 2: "", 3: "  two  spaces and   more\n\n", 4: LONG, 5: "it's <|endoftext|> here", 6: LONG[:3000] + "x" + LONG[3010:],
    7: " leading", 8: "\ttab \x0b end ", 9: LONG, 10: "one", 11: "one two", 12: "é" * 49 + "́ á b", 13: "aaaa" * 60, 14: "b" + "aaaa" * 40,
}


def frame(spark, *more):
    rows = [(i, t, 7, "x") for i, t in [*TEXTS.items(), *more]]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, ids string")


def expected_ids(name):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in TEXTS.items()}


@pytest.mark.parametrize("n", [1, 31, 33, 65536, 65537, 200_001])
def test_segment_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 60_000).astype(np.uint32)
    segment = token_files.encode(ids)
    assert (token_files.decode(segment) == ids).all()
    if n > token_files.BLOCK:
        assert (token_files.decode(segment, first=1) == ids[token_files.BLOCK:]).all()
        damaged = segment | {"words": segment["words"][:-8] + b"12345678"}
        with pytest.raises((ValueError, IndexError)):
            token_files.decode(damaged)


def test_token_files_hold_all_ids_in_order(spark):
    want, at = expected_ids("byte_bpe_50k.json"), 0
    got = {r.doc_id: r for r in token_files.read_ids(token_files.write_ids(frame(spark), tokenizer_file("byte_bpe_50k.json")), with_ids=True).collect()}
    for doc in sorted(TEXTS):
        assert bytes(got[doc].ids) == want[doc].tobytes(), doc
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (at, len(want[doc]), zlib.crc32(want[doc].tobytes()))
        at += len(want[doc])
    odd = token_files.write_ids(frame(spark, (None, "null id"), (4, LONG)), tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_ids(odd).count() == len(TEXTS) + 2
    assert token_files.read_ids(token_files.write_ids(frame(spark).limit(0), tokenizer_file("byte_bpe_50k.json"))).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_letters_that_normalizers_change(name):
    """Letters that fall apart or change when normalized leave the ids of the texts beside them right."""
    changed = [c for c in map(chr, range(0x80, 0x30000)) if unicodedata.normalize("NFC", c) != c or c.isalpha() and not c.lower().isalpha()]
    texts = ["plain English words, then more."] + [f"the word {c} and a{c}b or {c * 2}. end" for c in changed]
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    ids, ends = Encoder(tokenizer_file(name), 2)(pa.array(texts))
    for text, start, end in zip(texts, ends[:-1], ends[1:]):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2], text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_are_encoded_once_whatever_mark_follows(name):
    """Words are learned without the marks after them, and the ids of marks, line ends and contractions in any order stay right."""
    encode = Encoder(tokenizer_file(name), 2)
    encode(pa.array(["".join(f" {word}{mark}" for word in ("house", "Straße", "canción") for mark in ("", ",", ".", "!!", ".\nIt", "&&&"))]))
    assert sum("house" in piece or "Straße" in piece or "canción" in piece for piece in encode.known) == 3
    made = random.Random(8)  # made-up strings of awkward characters
    parts = ["a", "It", "é", "×", "ß", "\u0301", "\u0338", "'s", "'", ".", "<", "=", "_", "—", "7", " ", " ", "\n", "\r", "\x85", "\u2003", "м", "日", "<|endoftext|>"]
    texts = ["".join(made.choices(parts, k=made.randrange(30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    ids, ends = encode(pa.array(texts))
    for text, start, end in zip(texts, ends[:-1], ends[1:]):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2], text


def test_packing_places_every_id_once(spark):
    want = expected_ids("word_bpe_49k.json")
    rows = packing.pack(frame(spark), tokenizer_file("word_bpe_49k.json"), window=64, shard_documents=5).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc, ids in want.items():
        at = 0
        for row in sorted(pieces[doc], key=lambda r: r.start):
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + row.length].tobytes()))
            at += row.length
        assert at == len(ids)
    for sequence in sequences.values():
        ends = np.cumsum([r.length for r in sorted(sequence, key=lambda r: r.offset)])
        assert sorted(r.offset for r in sequence) == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(frame(spark).limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0
    assert packing.pack(frame(spark, (None, "a"), (2, "")), tokenizer_file("word_bpe_49k.json")).count() >= len(TEXTS) + 2


def test_windows_are_filled_with_like_documents():
    documents = [np.array([1, 2, 3] * 4), np.array([7, 8, 9] * 4), np.array([1, 2, 3] * 3 + [5]), np.array([7, 8, 9] * 3 + [6]), np.array([20, 21])]
    idf = packing.term_weights(np.bincount(np.concatenate([np.unique(d) for d in documents])), len(documents))
    assert packing.fill_order(documents, idf, window=22, query_terms=8)[:2] == [0, 2]


def test_like_documents_meet_across_shards(spark):
    """Ten documents on each of 60 topics, dealt over the ids: windows hold one topic or two, though a shard holds a tenth of the corpus."""
    made = random.Random(3)
    topics = [["".join(made.choices("bcdfgklmnprst", k=7)) for _ in range(12)] for _ in range(60)]
    texts = {i: " ".join(made.choices(topics[i % 60], k=40)) for i in range(600)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    windows = defaultdict(set)
    rows = packing.pack(df, tokenizer_file("word_bpe_49k.json"), window=1024, shard_documents=60).collect()
    for row in rows:
        windows[row.sequence_id].add(row.doc_id % 60)
    full = [topics for s, topics in windows.items() if sum(r.length for r in rows if r.sequence_id == s) == 1024]
    assert {r.doc_id for r in rows} == set(texts) and np.mean([len(t) for t in full]) < 3


@pytest.mark.parametrize("size,threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicate_groups_equal_all_pairs(spark, size, threshold):
    made = random.Random(size)
    texts, base = dict(TEXTS), [f"w{made.randrange(300)}" for _ in range(120)]
    for i in range(100, 160):
        words = list(base)
        for _ in range(made.randrange(6)):
            words[made.randrange(len(words))] = f"edit{made.randrange(9)}"
        texts[i] = " ".join(words).upper() if i % 7 == 0 else "  ".join(words)
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(low))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    for _ in texts:
        for a, b in combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * threshold) * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, texts[100], "x"), (101, texts[101], "x")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, value string"), size, threshold).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id), row.doc_id


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.root) for r in near_duplicates.components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


@pytest.mark.parametrize("text", [b"", b"z", b"aaaa", b"mississippi", b"abab" * 9, bytes(RANDOM.choices(b"ab ", k=400)), "äöü hallo äöü".encode()])
def test_suffix_order(text):
    data = np.frombuffer(text, np.uint8)
    assert list(suffixes.suffix_order(data, 500)) == sorted(range(len(text)), key=lambda i: text[i:])


def test_a_stored_step_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    stored(spark.range(1000).repartition(5, "id").groupBy("id").count())
    for _ in range(50):  # files are dropped in the background
        if not (left := shuffled() - before):
            break
        time.sleep(0.1)
    assert not left


def test_a_discarded_step_leaves_no_files(spark):
    table, other = stored(spark.range(5)), stored(spark.range(3))
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    assert os.path.exists(folder)
    discard(table)
    assert not os.path.exists(folder) and other.count() == 3
    with pytest.raises(KeyError):
        discard(spark.read.parquet(*other.inputFiles()))
    assert other.count() == 3


@pytest.mark.parametrize("crowd", [1000, 1])
def test_repeated_strings_go_from_later_documents(spark, crowd, monkeypatch):
    seen = defaultdict(set)
    texts = {i: (t or "").encode() for i, t in TEXTS.items()} | {20 + i: f"{i} start {LONG[500:560 + i]} end {i}".encode() for i in range(6)}
    for doc, text in texts.items():
        for k in range(len(text) - 49):
            seen[text[k:k + 50]].add(doc)
    spans = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda docs, length: spans(docs, length, crowd=crowd))
    rows = [(i, None if t is None else t.decode(), "x") for i, t in texts.items()] + [(None, LONG, "x"), (4, LONG, "x")]
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string, piece string")).collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts.get(row.doc_id, LONG.encode())
        gone = bytearray(len(text) + 1)
        for k in range(len(text) - 49):
            if row.doc_id is not None and min(seen[text[k:k + 50]]) < row.doc_id:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(text), len(text) - len(kept), kept), row.doc_id
        assert row.n_spans == len(re.findall(b"\1+", bytes(gone)))


@pytest.mark.parametrize("crowd", [1000, 1])
def test_passes_find_all_repeats_and_leave_no_stretches(spark, crowd, monkeypatch):
    def found():
        return sorted((r.doc_id, r.begins, r.ends) for r in repeats.repeated_spans(frame(spark), crowd=crowd).collect())

    def noted(df, *partitions):
        table = stored(df, *partitions)
        if "piece" in df.columns:
            folders.update(map(os.path.dirname, table.inputFiles()))
        if partitions:
            passes.update(r["pass"] for r in table.select("pass").distinct().collect())
        return table

    at_once, folders, passes = found(), set(), set()
    monkeypatch.setattr(repeats, "stored", noted)
    monkeypatch.setattr(repeats, "PASS_BYTES", 1000)
    assert found() == at_once and at_once
    assert passes == set(range(repeats.PASSES))
    assert folders and not any(map(os.path.exists, folders))


def test_ids_take_little_space_in_a_shuffle_and_come_back():
    ids = np.sort(np.random.default_rng(3).integers(repeats.SHARED, 2**62, 500))
    near = np.arange(10**12, 10**12 + 30_000, 3)
    assert all((repeats._ids(repeats._planes(i)) == i).all() for i in (ids, near, ids[:1]))
    assert len(pa.compress(repeats._planes(near), "lz4", asbytes=True)) < len(pa.compress(near.tobytes(), "lz4", asbytes=True)) / 2


def test_a_common_phrase_does_not_store_every_string_around_it(spark, monkeypatch):
    """Forty made-up texts share only a short phrase: the strings around it are compared in a few longer pieces."""
    made, sizes = random.Random(4), []

    def measured(df):
        df = stored(df)
        if "piece" in df.columns:
            sizes.append(sum(len(r.piece) for r in df.select("piece").collect()))
        return df

    monkeypatch.setattr(repeats, "stored", measured)
    around = lambda: "".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=60))
    texts = spark.createDataFrame([(i, f"{around()} a phrase common to all of them {around()}") for i in range(40)], "doc_id long, text string")
    assert repeats.repeated_spans(texts, crowd=5).count() == 0
    assert sizes[0] > 0 and sum(sizes[1:]) < 5 * sizes[0]


def test_texts_that_share_a_few_words_have_no_anchor_in_common():
    """Made-up texts share 20 bytes, too few to make a repeated string likely: none of their stretches is compared."""
    made = random.Random(5)
    around = lambda: "".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=60))
    found = [set(repeats.stretches(*utf8(pa.array([f"{around()} words in all texts {around()}"])), 50)[0].tolist()) for _ in range(40)]
    assert sum(map(len, found)) == len(set().union(*found))


PAGE = """<!doctype html><html><head><title>T</title><script>x = "<p>";</script></head><body><nav><ul><li>Menu<li>More</ul></nav>
<header>Site</header><div class="cookie-notice">Cookies</div><div class="box">%s</div><div id=body><h1>Title&nbsp;%d</h1><p>First <b>bold<br>text
 &amp; more &lt;b&gt; %d<p>Second &copy %d</div><form>Search <input></form><div class="comments">Nice</div><aside>Ad</aside><footer>End</footer></body>"""


def test_template_text_is_learned_from_the_pages_of_a_host(spark):
    rows = [(i, f"https://a.example/{i}", PAGE % ("Follow our channel", i, i, i), 1) for i in range(12)]
    rows += [(50, "https://b.example/", PAGE % ("Only here", 5, 5, 5), 1), (51, None, None, 1), (52, "junk", "", 1), (53, "https://b.example/x", "plain < text", 1), (50, "https://b.example/", PAGE % ("Only here", 5, 5, 5), 1)]
    got = extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert texts[3] == "Title 3\n\nFirst bold text & more <b> 3\n\nSecond © 3"
    assert texts[50].startswith("Only here\n\nTitle 5")
    assert (texts[51], texts[52], texts[53]) == ("", "", "plain < text")


@pytest.mark.parametrize("wrapper", ['<body class="has-sidebar">%s</body>', '<body class="comments-open">%s', "<body><form>%s</form></body>", '<head><title>T</title><body><div class="no-sidebar">%s</div>'])
def test_parts_around_the_article_stay(wrapper):
    page = '<div class="menu">Home</div><div class=post><h2>Title</h2><p>A long enough text.</p></div><div class="comments"><p>Nice</p></div>'
    assert dom.texts(dom.parse(wrapper % page)) == ["Title", "A long enough text."]


def test_every_layout_of_a_small_host_has_a_template(spark):
    first = "<body><div class=top>Follow us</div><div class=post><p>First story %d</p></div></body>"
    second = "<body><article><h1>News</h1><p>Story number %d</p></article><section class=end><p>Call us today</p></section></body>"
    pages = [None, "", "<h1>Not found</h1>", *(first % i for i in range(3)), *(second % i for i in range(2))]
    rows = [(i, f"https://a.example/{i}", page) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == ["", "", "Not found", *(f"First story {i}" for i in range(3)), *(f"News\n\nStory number {i}" for i in range(2))]


@pytest.mark.parametrize("pages", [3, 12])
@pytest.mark.parametrize("kind", ["article", "div class=post"])
def test_titles_that_articles_share_stay(spark, pages, kind):
    page = f"<body><div class=top><h3>Follow us</h3></div><{kind}><h1>Dish %d</h1><h2>Ingredients</h2><p>Flour number %d</p></{kind.split()[0]}><p>Call us</p></body>"
    rows = [(i, f"https://a.example/{i}", page % (i, i)) for i in range(pages)]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Dish {i}\n\nIngredients\n\nFlour number {i}" for i in range(pages)}


def test_ids_made_from_titles_do_not_hide_text():
    page = '<article><h2 id="related-work">Related work</h2><p>One</p><section id="search-algorithms"><h2>Search</h2><p>Two</p></section>%s</article>'
    extra = '<div id="ad-1">Buy</div><section id="comments"><p>Nice</p></section><div class="share-links">Share</div><p>Three <button type=button>Copy</button></p>'
    assert dom.texts(dom.parse(page % extra)) == ["Related work", "One", "Search", "Two", "Three"]


def test_long_comments_are_not_the_article():
    post = "<div class=post><h1>A title</h1><p>A post of a few words is shorter than its comments.</p></div>"
    assert dom.texts(dom.parse(f"<body>{post}<div class=comments>{'<p>I could not agree more.</p>' * 90}</div>")) == ["A title", "A post of a few words is shorter than its comments."]


def test_deeply_nested_pages_keep_their_text_in_order(spark):
    page = "<body><div>One</div>" + "<div>" * 10_000 + "Two<p>Three</p>Four" + "</div>" * 10_000 + "<p>Five</p>"
    rows = [(i, f"https://a.example/{i}", page.replace("Two", f"Two {i}")) for i in range(2)]
    got = {r.page_id: r.text.split("\n\n") for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert dom.texts(dom.parse(page)) == ["One", "Two", "Three", "Four", "Five"]
    assert all(f"Two {i}" in got[i] for i in range(2))


def test_alignment_pairs_equal_labels_in_order():
    wrapper = dom.outline(dom.parse("<body><div class=a>1</div><p>2</p><p>3</p><h2>4</h2></body>"))
    page = dom.parse("<body><p>x<section>new</section><p>y<h2>z</h2></body>")
    dom.align(page, wrapper)
    numbers = {c.own_text(): c.number for c in page.children[0].children}
    assert numbers["z"] == 4 and numbers["new"] == -1 and 3 in (numbers["x"], numbers["y"])


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: datetime.datetime(2024, 1, 1, hour)
    head = lambda **h: [(k.replace("_", "-"), v) for k, v in h.items()]
    rows = [
        (1, "http://a.example:80/p/?b=1&a=2#x", at(1), 200, head(ETag='"one"', Content_Length="9", Age="0"), "d1"),
        (2, "HTTP://A.example/p?a=2&b=1&utm_source=z", at(2), 304, head(etag='W/"one"', content_length="0", age="5"), None),
        (3, "http://a.example/p?a=2&b=1", at(3), 200, head(ETag='"two"'), "d3"),
        (4, "http://a.example/p?a=2&b=1", at(4), 304, head(ETag='"one"'), None),
        (5, "http://a.example/p?a=2&b=1", at(3), 304, None, None),
        (6, "http://a.example/p?a=2&b=1", at(0), 304, head(), None),
        (7, None, at(5), 304, head(), None),
        (8, "http://a.example/p?a=2&b=1", None, 304, head(), None),
        (9, "http://a.example/p?a=2&b=1", at(9), 304, head(), None),
        (9, "http://a.example/p?a=2&b=1", at(9), 304, head(), None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, digest string"
    records = spark.createDataFrame(rows, schema)
    got = revisits.resolve_revisits(records).collect()
    assert len(got) == 8
    found = {r.record_id: (r.outcome, r.original_id) for r in got}
    assert found == {2: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 1), 6: ("missing", None), 7: ("missing", None), 8: ("missing", None), 9: ("resolved", 3)}
    headers = {h.name: h.value for r in got if r.record_id == 2 for h in r.headers}
    assert headers == {"Content-Length": "9", "etag": 'W/"one"', "age": "5"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
