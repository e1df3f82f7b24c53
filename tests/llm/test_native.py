import functools
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from raterlink.llm.languages import identify_languages, learn_languages
from raterlink.llm.line_quality import clean_documents, document_counts, judge_documents
from raterlink.llm.link_trust import host_links, judge_urls, spread_trust
from raterlink.llm.metadata_shards import shard_documents
from raterlink.llm.queries import URL_RULES
from raterlink.llm.syncmers import with_fingerprint, with_likeness

WORD = r"[^\x20\x09-\x0D]+"
# Made up for the tests.
TEXTS = [
    None, "", " \n ", "one", "a b c a b c", "a a a a", "A line\nA line\n\n \nother|line\nA line", "x\x0b\x0cy\r\nx y\r",
    "é ß # $ % 🙂 <|im_end|>", "to be or not to be " * 200, "w " * 49, " ".join(f"w{i}" for i in range(50)),
    "\n".join(f"line {i % 7} of {i}" for i in range(90)), "z" * 40_000, "数据处理引擎" * 400,
]


def counts_by_hand(text):
    words = re.findall(WORD, text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for found in windows.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)


def frame(spark, texts):
    rows = [(i, text, f"s{i % 3}", "en", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, host int")


def test_counts_match_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = TEXTS + [" ".join(f"v{i}" for i in rng.integers(0, 9, n)) for n in (3, 60, 300, 2000)]
    found = {row.doc_id: row for row in document_counts(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        row = found[i]
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == counts_by_hand(text), (i, got)


def test_boilerplate_goes_and_copies_stay(spark):
    name = lambda *parts: "".join(chr(97 + int(digit)) for part in parts for digit in f"{part:03}")
    own = lambda i: "\n".join(" ".join(name(i, j, k) for k in range(10)) for j in range(12))
    notice = "All rights reserved by the owner of this site."
    texts = [f"{notice}\n{own(i)}" for i in range(60)]  # ordinary pages with a notice
    texts += [own(999)] * 80  # copies of one good document
    texts += ["\n".join([notice.upper()] * 10)] * 2 + [None, ""]
    docs = frame(spark, texts).withColumn("source", F.lit("host"))
    kept = {row.doc_id for row in judge_documents(docs).where("kept").collect()}
    assert kept == set(range(140))
    cleaned = {row.doc_id: row.text for row in clean_documents(docs).collect()}
    assert cleaned == {i: own(i) if i < 60 else own(999) for i in range(140)}
    assert clean_documents(docs).columns == docs.columns
    assert judge_documents(docs.limit(0)).count() == 0


def test_boilerplate_is_found_on_hosts_full_of_it(spark):
    rng = np.random.default_rng(12)
    line = lambda: " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(10))
    menu = [line() for _ in range(18)]
    pages = ["\n".join(menu[:3] + [line() for _ in range(7)]) for _ in range(30)]  # 30% template
    pages += ["\n".join(menu + [line() for _ in range(2)]) for _ in range(40)]  # 90%
    pages += ["\n".join(menu[:n]) for n in range(8, 18)]  # nothing else
    good = [line() for _ in range(12)]

    def changed(i):
        words = good[i % 12].split()
        words[i // 12 % 10] = f"other{chr(97 + i % 26)}"
        return "\n".join(good[: i % 12] + [" ".join(words)] + good[i % 12 + 1 :])

    copies = [changed(i) for i in range(120)]  # slightly different copies of one good document
    rows = [(i, text, "menus") for i, text in enumerate(pages)] + [(100 + i, text, "copies") for i, text in enumerate(copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {row.doc_id for row in judge_documents(docs).where("kept").collect()} == {*range(30), *range(100, 220)}
    cleaned = {row.doc_id: row.text for row in clean_documents(docs).collect()}
    assert all(cleaned[i] == "\n".join(pages[i].split("\n")[3:]) for i in range(30))
    assert all(cleaned[100 + i] == text for i, text in enumerate(copies))


@pytest.mark.parametrize("own_words", [5, 10, 15, 200])
def test_pages_of_a_template_are_judged_alike_however_little_is_their_own(spark, own_words):
    rng = np.random.default_rng(own_words)
    words = lambda n: " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(n))
    menu = [words(12) for _ in range(20)]
    rows = [(i, "\n".join([*menu, words(own_words)]), "menus") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge_documents(docs).collect()
    assert {row.kept for row in judged} == {own_words == 200}
    assert {len(row.boilerplate) for row in judged} == {20}


def url_by_hand(url):
    head, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host) :])[0] if found else ""
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_urls_and_rules(spark):
    urls = [None, "", "no host", "http://", "://A.Net", "http://a.NET/x?u=http://b.org/fr/", "ftp://É.example.com/de/#/fr/",
            "http://example.com/de", "http://example.com/de/a b?x", "x://notexample.com/de/", "http://example.net/en/x",
            "http://m.example.net/fr/", "http://a.org/fr/\nx", "http://a.org\n/fr/", "http://org/fr/", "http://a.net?b/", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    for row in judge_urls(pages, URL_RULES).collect():
        host, path, rule, verdict = url_by_hand(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or "allow")


def test_distrust_goes_on_until_it_has_settled(spark):
    """A chain of hosts that leads to a blocked one."""
    links = spark.createDataFrame([(f"h{i}", f"h{i - 1}", 1) for i in range(1, 41)], "source string, target string, links long")
    seeds = spark.createDataFrame([("h0", "block")], "host string, verdict string")
    found = {row.host: row.distrust for row in spread_trust(links, seeds).collect()}
    assert all(abs(found[f"h{i}"] - 0.15 * 0.85**i) < 1e-9 for i in range(41))


def test_trust_matches_matrix_powers_and_decides(spark):
    link = lambda *targets: "".join(f'<a class=x HREF="{t}">x</a>' for t in targets)
    html = {"good.org": link("https://Friend.test/a", "/own", "//both.test"), "friend.test": link("http://far.test/?q"),
            "bad.net": link("http://friend.test"), "shady.test": link("http://bad.net/", "http://bad.net/2"),
            "both.test": link("http://bad.net", "http://shady.test"), "far.test": None}
    pages = spark.createDataFrame([(i, f"http://{h}/fr/x", t) for i, (h, t) in enumerate(html.items())],
                                  "page_id long, url string, html string")
    hosts = sorted(html)
    links = host_links(pages.withColumn("host", F.regexp_extract("url", "//([^/]*)", 1)))
    matrix = np.zeros((6, 6))
    for row in links.collect():
        matrix[hosts.index(row.source), hosts.index(row.target)] = row.links
    seeds = spark.createDataFrame([("good.org", "allow"), ("bad.net", "block")], "host string, verdict string")
    found = {row.host: (row.trust, row.distrust) for row in spread_trust(links, seeds, 6).collect()}
    for column, flow, seed in ((0, matrix, "good.org"), (1, matrix.T, "bad.net")):
        part = flow / np.maximum(flow.sum(axis=1, keepdims=True), 1)
        start = score = np.array([0.15 * (h == seed) for h in hosts])
        for _ in range(6):
            score = start + 0.85 * score @ part
        assert np.allclose(score, [found.get(h, (0, 0))[column] for h in hosts])
    verdicts = {row.host: row.verdict for row in judge_urls(pages, URL_RULES).collect()}
    assert verdicts == {"good.org": "allow", "friend.test": "allow", "far.test": "allow", "bad.net": "block",
                        "shady.test": "block", "both.test": "allow" if found["both.test"][0] > found["both.test"][1] else "block"}


def test_many_linking_hosts_do_not_hide_a_blocked_one(spark):
    link = lambda *hosts: "".join(f'<a href="http://{host}/">x</a>' for host in hosts)
    html = {"bad.net": None} | {f"only{i}.test": link("bad.net") for i in range(50)}
    html["once.test"] = link("bad.net", *(f"other{i}.test" for i in range(40)))
    pages = spark.createDataFrame([(i, f"http://{h}/", t) for i, (h, t) in enumerate(html.items())],
                                  "page_id long, url string, html string")
    allowed = {row.host for row in judge_urls(pages, URL_RULES).where("verdict = 'allow'").collect()}
    assert allowed == {"once.test"}


def test_shards_are_even_and_keep_copies_together(spark):
    rng = np.random.default_rng(8)
    texts = TEXTS[:13] + ["é" * int(n) for n in rng.integers(1, 2000, 900)] + ["copy " * 30] * 300 + ["twice"] * 2
    docs = frame(spark, texts).withColumn("size", F.lit("x")).withColumn("shard", F.lit("x"))
    rows = shard_documents(docs, 8).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        places[data].add(row.shard)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 0.05 * sum(sizes.values()) / 8
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    small = sum(sizes.values()) // 800
    for data, found in places.items():
        assert len(found) == 1 or (len(data) + 16) * texts.count(data.decode()) > small
    assert shard_documents(docs.limit(0), 8).count() == 0


def fingerprint_by_hand(text):
    """All runs of five words whose smallest single-word hash is at an end, and the first and last run."""
    signed = lambda value: value - (1 << 64) * (value >> 63)
    words = re.findall(r"[\u4e00-\u9fff\u30a0-\u30ff]|[^\x20\x09-\x0D\u4e00-\u9fff\u30a0-\u30ff]{1,12}", text or "")
    hashes = [signed(xxhash.xxh64_intdigest(word.encode(), 42)) for word in words]

    def together(run):
        return functools.reduce(lambda seed, h: xxhash.xxh64_intdigest(struct.pack("<q", h), seed), run, 42) % 2**32

    runs = [(hashes[i : i + 5], i) for i in range(len(hashes) - 4)]
    places = {}
    for run, i in runs if len(hashes) >= 5 else [(hashes, 0)] if hashes else []:
        if len(run) < 5 or i in (0, len(hashes) - 5) or min(run[0], run[4]) <= min(run[1:4]):
            places.setdefault(together(run), i)
    return "".join(f"{h:08x}{places[h]:08x}" for h in sorted(places))


def test_fingerprints_follow_edits(spark):
    rng = np.random.default_rng(6)
    make = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 5000, n))
    texts = TEXTS + [make(500) for _ in range(20)]
    edited = [(t or "")[: len(t or "") * 3 // 4] + make(100) if i >= len(TEXTS) else t for i, t in enumerate(texts)]
    moved = ["new words first " * 9 + (t or "") for t in texts]
    rows = [(i, *x) for i, x in enumerate(zip(texts, edited, moved, texts[1:] + [make(9)], strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, moved string, other string")
    for column in ("text", "edited", "moved", "other"):
        docs = with_fingerprint(docs, column, f"{column}_print")
    for column in ("edited", "moved", "other"):
        docs = with_likeness(docs, "text_print", f"{column}_print", column + "_like")
    for row in docs.collect():
        assert row.text_print == fingerprint_by_hand(row.text)
        if row.doc_id < len(TEXTS):
            assert row.edited_like == 1 and row.text_print == row.edited_print
        else:
            assert row.edited_like > 0.4 and row.moved_like > 0.7 and row.other_like < 0.1


def test_every_word_counts_in_a_fingerprint(spark):
    words = [f"w{i}" for i in np.random.default_rng(10).integers(0, 5000, 600)]
    texts = [" ".join(words)] + [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(len(words))]
    found = with_fingerprint(frame(spark, texts))
    assert found.select("fingerprint").distinct().count() == len(texts)


def test_likeness_survives_insertions_inside_a_text(spark):
    rng = np.random.default_rng(7)
    make = lambda n: [f"w{i}" for i in rng.integers(0, 5000, n)]
    rows = []
    for _ in range(20):
        words = make(2000)
        rows.append((" ".join(words), " ".join(words[:700] + make(20) + words[700:1300] + words[1330:])))
    docs = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "text string, other string")), "other", "other_print")
    likeness = [row.like for row in with_likeness(docs, "fingerprint", "other_print", "like").collect()]
    assert min(likeness) > 0.8


def test_a_passage_marks_texts_of_any_length(spark):
    """Two texts of 20,000 words that share 400 have anchors in common."""
    rng = np.random.default_rng(8)
    make = lambda n: [f"w{i}" for i in rng.integers(0, 50_000, n)]
    shared = [make(400) for _ in range(10)]
    rows = [(" ".join(make(9000) + x + make(11_000)), " ".join(make(16_000) + x + make(4000))) for x in shared]
    docs = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "text string, other string")), "other", "other_print")
    assert all(row.like > 0 for row in with_likeness(docs, "fingerprint", "other_print", "like").collect())


def test_an_insertion_leaves_texts_without_spaces_alike(spark):
    rng = np.random.default_rng(9)
    text = "".join(chr(0x4E00 + c) for c in rng.integers(0, 3000, 800))
    docs = with_fingerprint(with_fingerprint(spark.createDataFrame([(text, "新" + text)], "text string, other string")), "other", "other_print")
    assert with_likeness(docs, "fingerprint", "other_print", "like").first()["like"] > 0.9


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


def test_languages_of_held_out_documents(spark, documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    samples = learn_languages(documents.where(~held_out))
    assert all(len(sample) <= 110_000 for sample in samples.values())
    found = identify_languages(documents.where(held_out), samples).join(documents, "doc_id")
    right, rows = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * rows
    odd = {row.doc_id: row for row in identify_languages(frame(spark, [None, "", "12 %", "the " * 90_000, "数据"]), samples).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and not any(odd[i].accepted for i in range(3))
    assert odd[3].lang_pred in samples and odd[4].lang_pred in samples
    assert all(0 <= row.score <= 1 for row in odd.values())
    assert identify_languages(documents.limit(0), {}).count() == 0
