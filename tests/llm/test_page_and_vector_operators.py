"""Archives, page texts and vector search against direct computations."""

import hashlib

import numpy as np
import pytest

from dosewise.llm import archives, neighbours, wrappers


def test_archives_return_every_page(spark):
    big = "é" * 600
    pages = [(1, "http://a.example/x", big), (2, "http://a.example/x", big), (3, None, None), (4, "no host\n", "small"),
             (5, "http://b.example/", "small"), (6, "http://www.b.example", big + "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in archives.archive_round_trip(df).collect()}
    assert len(found) == 6
    for i, _, html in pages:
        raw = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
    assert (found[1].record_type, found[1].refers_to) == ("revisit", 2)
    assert all(found[i].record_type == "response" for i in (2, 3, 4, 5, 6))
    assert archives.archive_round_trip(df.limit(0)).count() == 0


def test_url_keys_sort_by_reversed_host():
    assert archives.url_key("https://www.News.example.org:80/a?b=1#c") == "org,example,news)/a?b=1"


def test_page_text_is_the_article():
    html = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav>menu</nav><div class=ad>buy</div>"
            "<article><h1>Big&amp;</h1><p><b>one\n two<br><p>three<aside>side</aside></p><div id=comments>hey</div></article>"
            "<footer>&copy; x</footer>")
    assert wrappers.main_text(html) == "Big&\none two\nthree"
    assert wrappers.main_text("") == ""


@pytest.mark.parametrize("page", [
    '<body class="home has-sidebar">{}</body>',
    '<article class="post comments-open">{}</article>',
    '<main class="content no-sidebar">{}</main>',
    '<article data-note="the hidden valley" title="hidden">{}</article>',
    '<form action="/"><div class=nav>menu</div>{}<input name=q></form>',
    '<p hidden>Skip</p><form id=f><header>Site</header><div>{}</div></form>',
    '<div class="sidebar layout"><nav>menu</nav><article>{}</article></div>',
    '<article>{}<section id=comments><article class=comment-body><p>Nice!</p></article></section></article>',
    '<article>{}</article><ol class=comment-list><article><p>Nice!</p></article></ol>',
    '<div>{}</div><form><p>Your address</p><input></form>',
    "<div>" * 5000 + "{}" + "</div>" * 5000,
])
def test_article_is_found_on_pages_of_many_forms(page):
    assert wrappers.main_text(page.replace("{}", "<h1>River rises</h1><p>The lower town is flooded.</p>")) == (
        "River rises\nThe lower town is flooded.")


def test_hidden_parts_are_left_out():
    for attributes in ("hidden", 'aria-hidden="true"', 'style="color:red; display: none"', "id='cookie-notice'"):
        assert wrappers.main_text(f"<p>seen</p><div {attributes}>unseen</div>") == "seen"


def test_hosts_with_deeply_nested_pages(spark):
    deep = lambda i: "<div>" * 1500 + f"<p>Story {i}</p>" + "</div>" * 1500 + "<div>Always here</div>"
    pages = [(i, f"https://user@Deep.example:80/{i}", deep(i)) for i in range(9)]
    found = wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(9)}


def test_texts_that_a_host_repeats_are_template(spark):
    pages = [(i, f"http://h.example/{i}", f"<body><div>Always here</div><div><p>Story {i} of many</p></div></body>") for i in range(12)]
    df = spark.createDataFrame([*pages, (99, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_pages(df).collect()}
    assert found == {i: f"Story {i} of many" for i in range(12)} | {99: ""}
    assert wrappers.extract_pages(df.limit(0)).count() == 0


def test_near_copies_of_an_article_keep_their_text(spark):
    def page(i, date, story):
        html = f"<article><h1>{date}</h1><div class=by>Written by the desk</div><p>{story}</p><p>{story[::-1]}</p></article>"
        return i, f"http://{'copies' if i < 20 else 'mixed'}.example/{i}", html

    report = "The river rose by two metres overnight and has flooded the lower town."
    pages = [page(i, f"Day {i}", report) for i in range(20)]
    # Another host has as many copies, but also enough other articles to show what its template is.
    pages += [page(i, f"Day {i}", report if i < 80 else f"Story {i} tells of something else that happened.") for i in range(20, 90)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_pages(df).collect()}
    for i in range(90):
        story = report if i < 80 else f"Story {i} tells of something else that happened."
        by = ["Written by the desk"] if i < 20 else []
        assert found[i].split("\n") == [f"Day {i}", *by, story, story[::-1]]


def test_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(3000, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.every_fiftieth(df).collect()
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-score)[:5].tolist()))
    assert len(found) == 300 and hits >= 0.9 * 300
    assert neighbours.every_fiftieth(df.limit(0)).count() == 0


def test_search_counts_repeated_rows_once(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(data) for _ in range(6 if i % 3 else 1)]
    found = neighbours.every_fiftieth(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    for q in (0, 50):
        score = unit @ unit[q]
        score[q] = -2
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert own == list(enumerate(np.argsort(-score)[:5].tolist(), 1))
