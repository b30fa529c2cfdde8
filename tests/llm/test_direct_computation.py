"""Corpus operators against plain Python over the same rows. All texts and credentials are made up."""

import hashlib
import random
import re
from collections import Counter

from dosewise.llm import archives, licenses, secrets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_archive_with_many_captures_of_one_address(spark):
    draw = random.Random(4)
    urls = ["http://hot.example/\tpage", *(f"http://h{i}.example/p" for i in range(900))]
    pages = [(i, urls[0] if i % 3 else draw.choice(urls), str(i % 700) * (500 if i % 7 else 3)) for i in range(6000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    rows = archives.archive_round_trip(df).collect()
    newest = {}
    for i, _, html in pages:
        newest[html] = max(i, newest.get(html, i))
    expected = set()
    for i, _, html in pages:
        first = newest[html] if len(html) >= archives.LEAST_SHARED else i
        expected.add((i, len(html), hashlib.sha1(html.encode()).hexdigest(),
                      "response" if first == i else "revisit", None if first == i else first))
    assert len(rows) == len(pages)
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected


def test_one_address_is_found_in_several_blocks(spark):
    folder = archives.new_folder(spark, "archive")
    pages = spark.range(4000).selectExpr("id page_id", "if(id % 4 = 0, concat('http://b', id, '.example/'), 'http://c.example/') url",
                                         "'x' html", "'' digest", "cast(null as long) refers_to")
    captures = archives.write_archives(pages, folder)
    index = archives.write_index(captures, folder)
    asked = spark.createDataFrame([("example,c)/",), ("example,b8)/",), ("example,a)/",), ("zzz",), ("",)], "url_key string")
    blocks = archives.index_blocks(asked, index, folder).where("url_key = 'example,c)/'")
    assert blocks.select("index", "start").distinct().count() >= 3000 // archives.BLOCK_LINES
    found = sorted(r.page_id for r in archives.find_captures(asked, index, folder).collect())
    assert found == sorted([8, *(i for i in range(4000) if i % 4)])
    assert archives.find_captures(asked.limit(0), index, folder).count() == 0


def test_license_phrases_are_counted_in_words(spark):
    draw = random.Random(8)
    pieces = ["CC", "by", "cc-by", "general public license", "General\nPublic,License", "all rights reserved", "all rights",
              "é", "ccé by", "xcc by", "ALL-RIGHTS_RESERVED", "...", "word", "2024", "public license"]
    texts = [None, "", "cc by cc by", *(draw.choice([" ", "  ", "; "]).join(draw.choices(pieces, k=draw.randrange(1, 40))) for _ in range(300))]
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.license_labels(df).collect():
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = WORD.findall(lower)
        places = [(i, label) for label, phrase in phrases.items() for i in range(len(words)) if words[i: i + len(phrase)] == phrase]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None)), texts[row.doc_id]
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_texts_with_thousands_of_notices(spark):
    notice = "Copyright 2020 A. Released under the MIT license.\n"
    n = 3 * licenses._BLOCK + 1
    df = spark.createDataFrame([(n, notice * n), (1, notice)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_labels(df).collect()}
    assert (found[n].labels, found[n].score) == (found[1].labels, found[1].score) == ("copyright,mit", 0.95)


def secret_spans(text):
    kinds = [
        (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    return sorted((m.start(), k, m.end()) for k, (p, fits) in enumerate(kinds) for m in re.finditer(p, text) if fits(m))


def test_secret_spans_and_their_owners(spark):
    draw = random.Random(9)
    example, live = "Zq8vK2mX7pL4wN9tR3yBe5", "Hx3nT6bY1cV8kM4gJ9sWd2"
    parts = ["password: ", "API_KEY='", "apikey = ", "token=", "toKen", "Secret:", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef",
             "abcdefabcdef", " ", "é😀", "\n", '"', "short", "a.b-c_d", "passwd", "="]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(400))]
    rows = [(i, t, f"s{i % 9}", "en") for i, t in enumerate(texts)]
    # One opaque value is published by all owners, the other belongs to one of them.
    rows += [(1000 + i, f"use {example} here", f"s{i}", "en") for i in range(9)]
    rows += [(2000 + i, f"use {live} here", "s1", "de") for i in range(9)]
    found = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string")).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        spans = secret_spans(text or "")
        count = Counter(k for _, k, _ in spans)
        listed = ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (count[0], count[1], count[2])
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
    assert all((found[1000 + i].spans, found[1000 + i].n_live) == ("", 0) for i in range(9))
    assert all((found[2000 + i].spans, found[2000 + i].n_live) == ("owned:4:26", 1) for i in range(9))


def test_ownership_counts_distinct_owners(spark):
    seen = [("a", f"o{i % 4}", f"r{i % 6}") for i in range(60)] + [("b", "o1", "r1")] * 50
    found = {r.value: (r.owners, r.repositories) for r in secrets.ownership(
        spark.createDataFrame(seen, "value string, owner string, repository string")).collect()}
    assert found == {"a": (4, len({(i % 4, i % 6) for i in range(60)})), "b": (1, 1)}
