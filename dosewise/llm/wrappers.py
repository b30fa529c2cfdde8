"""Main text of web pages by wrapper induction over the pages of each host."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.storage import stored

# A text is part of a host's template if it surely stands in the same place on this share
# of the host's different pages: the lower end of the share's confidence interval counts,
# at the square of this many standard errors. Fewer pages than TEMPLATE_PAGES never suffice.
TEMPLATE_SHARE = 0.8
CERTAINTY = 2.0
TEMPLATE_PAGES = round(CERTAINTY * TEMPLATE_SHARE / (1 - TEMPLATE_SHARE))
# Blocks nested deeper than this share the place of that depth.
MOST_DEPTH = 150
# Pages are near copies if more than this share of the text in their main elements is
# common, that is, stands in the same place on at least this share of the host's pages.
COPY_SHARE = 0.5

BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
NOISE = frozenset("""
    aside audio button canvas datalist dialog footer form head iframe input label map menu nav noscript object
    option select svg template textarea video
""".split())
# Words in a class, id or role that mark such parts.
NOISE_WORDS = frozenset("""
    ad ads adsense advert advertisement adverts advertorial banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation navigational newsletter notice notices
    pagination pager popup promo promoted promotion recommended related replies reply respond responses search share
    sharing shares sidebar sidebars signup social sponsor sponsored subscribe subscription toolbar widget widgets
""".split())
# Words that make a name tell of a state of the page, as in "has-sidebar" or "comments-open".
STATES = frozenset("allowed are closed disabled enabled has is no not open with without".split())
ARTICLES = ("article", "main")
# What a new element closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|xmp|noembed|noframes)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/a-z][^>]*>", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


@lru_cache(20_000)
def _element(tag: str, attributes: str) -> tuple[str, bool]:
    """Label of an element in the tree, and whether its text is noise by itself."""
    values: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), value.strip("\"'").lower())
    names = [name for a in ("class", "id", "role") for name in re.sub(r"\d+", "", values.get(a, "")).split()]
    words = [set(re.split(r"[^a-z]+", name)) for name in names]
    hidden = "hidden" in values or values.get("aria-hidden") == "true" or bool(
        re.search(r"display\s*:\s*none", values.get("style", "")))
    if tag in ("html", "body"):
        noise = False
    elif tag in ARTICLES:  # unless it is a comment or an advert as a whole
        noise = hidden or any(name in NOISE_WORDS for name in names)
    else:
        noise = tag in NOISE or hidden or any(w & NOISE_WORDS and not w & STATES for w in words)
    return (f"{tag}.{names[0]}" if names else tag).replace("/", ""), noise


def read_blocks(html: str) -> list[tuple[str, bool, bool, str]]:
    """Text blocks of a page in order: (place, noise, in the main element, text).

    A place is the path of block elements; siblings of one label share it, which
    folds repeated parts of a page into one node. Whatever stands in a noise element
    is noise, with two exceptions: a form that holds more text than the page has
    outside of it is the page's frame, and if a page has an article only inside noise
    elements, these are not noise.
    """
    out: list[tuple[str, tuple[int, ...], bool, str]] = []
    held: list[str] = []
    # Tags of noise elements, and which of them hold an article.
    noisy_tags: list[str] = []
    holders: set[int] = set()
    # Open elements as (tag, place, noise elements around, main, depth); inline ones keep their parent's place.
    stack: list[tuple[str, str, tuple[int, ...], bool, int]] = [("", "", (), False, 0)]

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((*stack[-1][1:4], text))

    def close(to: int) -> None:
        if any(x[0] in BLOCKS for x in stack[to:]) or stack[-1][2] != stack[to - 1][2]:
            flush()
        del stack[to:]

    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            held.append(html[at: m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
                if stack[i][0] in ("article", "main", "body") and tag not in BLOCKS:
                    break
            continue
        if tag == "br":
            held.append(" ")
        if tag in VOID:
            if tag == "hr":
                flush()
            continue
        if tag in BLOCKS:
            shut = CLOSES.get(tag, ())
            for i in range(len(stack) - 1, 0, -1):
                # A paragraph ends where any other block begins.
                if stack[i][0] == "p" or stack[i][0] in shut:
                    close(i)
                elif stack[i][0] in BLOCKS:
                    break
            flush()
        label, noise = _element(tag, m[4])
        _, place, around, main, depth = stack[-1]
        if tag == "header" and not main:
            noise = True
        if noise:
            flush()
        elif tag in ARTICLES:
            holders.update(around)
        if noise:
            around = (*around, len(noisy_tags)) if len(around) < MOST_DEPTH else around
            noisy_tags.append(tag)
        if tag in BLOCKS and depth < MOST_DEPTH:
            place, depth = f"{place}/{label}", depth + 1
        stack.append((tag, place, around, main or tag in ARTICLES and not noise, depth))
    held.append(html[at:])
    flush()
    return _judged(out, noisy_tags, holders)


def _judged(blocks: list[tuple[str, tuple[int, ...], bool, str]], noisy_tags: list[str],
            holders: set[int]) -> list[tuple[str, bool, bool, str]]:
    """Decides which of the noise elements around each block count."""
    size = {(): 0}
    for _, around, _, text in blocks:
        if len(around) < 2:
            size[around] = size.get(around, 0) + len(text)
    frames = {x[0] for x, n in size.items() if x and noisy_tags[x[0]] == "form" and n > size[()]}
    if not any(main and frames.issuperset(around) for _, around, main, _ in blocks):
        frames |= holders
    return [(place, not frames.issuperset(around), main, text) for place, around, main, text in blocks]


def _tree(places: str) -> dict[str, list[str]]:
    """Children of every node of a folded page, from its places joined by spaces."""
    children: dict[str, list[str]] = {"": []}
    for place in places.split(" "):
        path = ""
        for label in place.split("/")[1:]:
            child = f"{path}/{label}"
            if child not in children:
                children[child] = []
                children[path].append(child)
            path = child
    return children


@lru_cache(5_000)
def aligned(page: str, reference: str) -> dict[str, str]:
    """Simple tree matching: the largest mapping of a page's places onto the reference's.

    Matched nodes have one label, matched parents, and keep the order of siblings.
    """
    a, b = _tree(page), _tree(reference)
    label = lambda node: node.rpartition("/")[2]

    @lru_cache(None)
    def match(x: str, y: str) -> tuple[int, tuple]:
        if label(x) != label(y):
            return 0, ()
        xs, ys = a[x], b[y]
        best = [[(0, ())] * (len(ys) + 1) for _ in range(len(xs) + 1)]
        for i, u in enumerate(xs):
            for j, v in enumerate(ys):
                size, _ = match(u, v)
                old = max(best[i][j + 1], best[i + 1][j], key=lambda t: t[0])
                new = (best[i][j][0] + size, (best[i][j][1], (u, v)))
                best[i + 1][j + 1] = new if size and new[0] > old[0] else old
        return 1 + best[-1][-1][0], best[-1][-1][1]

    found, todo = {}, [("", "")]
    while todo:
        x, y = todo.pop()
        found[x] = y
        chain = match(x, y)[1]
        while chain:
            chain, pair = chain
            todo.append(pair)
    return found


def _shape(blocks: list[tuple[str, bool, bool, str]]) -> str:
    return " ".join(dict.fromkeys(place.replace(" ", "") for place, _, _, _ in blocks))


def _digest(text: str) -> int:
    return zlib.crc32(text.encode()) << 20 | len(text) & 0xFFFFF


def _host(url: str = "url") -> Column:
    """Host name in an address, or an empty string."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1), F.lit("")))


def _surely(n: str, pages: str) -> Column:
    """Lower end of the confidence interval (Wilson's) for the share ``n`` of ``pages``."""
    n, pages = F.col(n), F.col(pages)
    margin = F.sqrt(CERTAINTY * (n * (pages - n) / pages + CERTAINTY / 4))
    return (n + CERTAINTY / 2 - margin) / (pages + CERTAINTY)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Per host the reference tree and the constant texts in it, from all of its pages.

    Every page's tree is aligned with the host's most frequent one. A text that most
    pages have in the same node is template; what varies is left as a slot. Pages
    with equal texts count once, and inside main elements so do all near copies of
    a host's most frequent article, so that copies do not become template.
    """
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                blocks = [x for x in read_blocks(html.as_py() or "") if not x[1]]
                if blocks:
                    rows.append((host, _shape(blocks), [x[0].replace(" ", "") for x in blocks], [_digest(x[3]) for x in blocks],
                                 [x[2] for x in blocks]))
            kinds = pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=["host", "shape", "places", "texts", "inside"])

    pages = stored(pages.select(_host().alias("host"), "html").where("host <> ''").mapInArrow(
        shapes, "host string, shape string, places array<string>, texts array<long>, inside array<boolean>"), "page-shapes")
    reference = (pages.groupBy("host", "shape").agg(F.count("*").alias("n")).groupBy("host")
                 .agg(F.max(F.struct("n", "shape")).alias("m"), F.sum("n").alias("pages"))
                 .where(F.col("pages") >= TEMPLATE_PAGES).select("host", F.col("m.shape").alias("reference")))
    distinct = stored(pages.withColumn("page", F.xxhash64("texts")).dropDuplicates(["host", "page"]).join(reference, "host")
                      .select("host", "shape", "places", "texts", "inside", "reference"), "distinct-pages")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, shape, places, texts, inside, reference in zip(*(c.to_pylist() for c in batch.columns)):
                to = aligned(shape, reference)
                found = {(to[p], t): i for p, t, i in zip(places, texts, inside) if p in to}
                rows += [(host, p, t, i) for (p, t), i in found.items()]
                rows += [(host, p, None, False) for p in {p for p, _ in found}]  # counts the pages that have the node
            kinds = pa.string(), pa.string(), pa.int64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=["host", "place", "text", "inside"])

    counts = (distinct.mapInArrow(placed, "host string, place string, text long, inside boolean")
              .groupBy("host", "place", "text").agg(F.count("*").alias("n"), F.max("inside").alias("inside"))
              .where(F.col("n") >= TEMPLATE_PAGES * COPY_SHARE))
    common = stored(_with_pages(stored(counts, "node-texts")).where(F.col("n") >= COPY_SHARE * F.col("pages")), "common-texts")
    # Rounding must not decide about texts that all of the fewest pages share.
    sure = _surely("n", "pages") >= TEMPLATE_SHARE - 1e-9
    constant = common.where(sure)
    own = _without_copies(distinct, common.where("inside")).where(sure)
    constant = (constant.where("not inside").select("host", "place", "text")
                .unionByName(constant.where("inside").select("host", "place", "text").join(own, ["host", "place", "text"], "left_semi"))
                .groupBy("host").agg(F.collect_list(F.struct("place", "text")).alias("constant")))
    return constant.join(reference, "host")


def _with_pages(counts: DataFrame) -> DataFrame:
    """Adds to each counted text how many pages have its node; nodes of few pages are left out."""
    nodes = counts.where("text is null and n >= %d" % TEMPLATE_PAGES).select("host", "place", F.col("n").alias("pages"))
    return counts.where("text is not null").join(nodes, ["host", "place"])


def _without_copies(distinct: DataFrame, common: DataFrame) -> DataFrame:
    """Counts the ``common`` texts of main elements anew, with all near copies on a host as one page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, shape, places, texts, inside, reference, common in zip(*(c.to_pylist() for c in batch.columns)):
                to = aligned(shape, reference)
                known = {(c["place"], c["text"]) for c in common}
                found = {(to.get(p), t) for p, t, i in zip(places, texts, inside) if i}
                length = lambda texts: sum(t & 0xFFFFF for _, t in texts)
                copy = length(found & known) > COPY_SHARE * length(found)
                rows += [(host, p, t, copy) for p, t in found & known]
                rows += [(host, p, None, copy) for p in {to[p] for p in places if p in to}]
            kinds = pa.string(), pa.string(), pa.int64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=["host", "place", "text", "copy"])

    known = common.groupBy("host").agg(F.collect_list(F.struct("place", "text")).alias("common"))
    counts = (distinct.join(known, "host").select(*distinct.columns, "common")
              .mapInArrow(run, "host string, place string, text long, copy boolean")
              .groupBy("host", "place", "text").agg(
                  (F.count_if(~F.col("copy")) + F.max(F.col("copy").cast("long"))).alias("n")))
    return _with_pages(counts)


def main_text(html: str, reference: str | None = None, constant: frozenset[tuple[str, int]] = frozenset()) -> str:
    """Blocks of the article, joined by line feeds.

    Noise elements and the host's constant texts go. If the page has an article or
    main element, only what stands in it counts.
    """
    blocks = read_blocks(html)
    kept = [x for x in blocks if not x[1]]
    if any(x[2] for x in kept):
        kept = [x for x in kept if x[2]]
    if constant and reference is not None:
        to = aligned(_shape([x for x in blocks if not x[1]]), reference)
        kept = [x for x in kept if (to.get(x[0].replace(" ", "")), _digest(x[3])) not in constant]
    return "\n".join(x[3] for x in kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html), with its length.

    A null or empty html has an empty text; a page without a host is read without a
    wrapper.
    """
    wrappers = stored(induce_wrappers(pages), "wrappers")
    pages = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, reference, constant in zip(*(batch.column(i) for i in (2, 3, 4))):
                known = frozenset((c["place"], c["text"]) for c in constant.as_py() or ())
                texts.append(main_text(html.as_py() or "", reference.as_py(), known))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    if wrappers.isEmpty():
        known = pages.withColumns({"reference": F.lit(None).cast("string"),
                                   "constant": F.lit(None).cast("array<struct<place:string,text:long>>")})
    else:
        known = pages.withColumn("host", _host()).join(wrappers, "host", "left").select(*pages.columns, "reference", "constant")
    return known.mapInArrow(run, "page_id long, url string, text string, n_chars long")
