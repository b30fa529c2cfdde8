"""Secret scans: credentials in texts, weighed by how many owners share them."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.tables import put_back, set_aside, with_columns
from dosewise.storage import stored

# Kinds in the order in which spans of one start are listed. The first three are
# reported wherever they match; "owned" spans are those that only one owner has.
KINDS = ("assign", "access", "hex", "owned")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
# Long unbroken strings that may be credentials of any other format.
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LEAST_BITS = 3.5
# What shows that an opaque string is a credential: how services mark their tokens ...
_ISSUED = re.compile(r"(?:.*/)?(?:gh[opsur]_|github_pat_|glpat-|xox[a-z]-|AIza|npm_|pypi-|dop_v1_|shpat_|whsec_)"
                     r"|sk[-_]|[pr]k_|hf_|ya29|eyJ")
# ... or a word for it right before, as in "API key: ", "Authorization: Bearer " or "PRIVATE KEY-----".
_NAMED = re.compile(r"""(?:key|token|secret|passw(?:or)?d|passphrase|pwd|credentials?|auth|authorization|bearer|basic|signature)
                        (?:[_-]?(?:id|value))?["'`)\]]*(?:\s+(?:is|was))?[\s:=>-]*["'`(\[]*\Z""", re.IGNORECASE | re.VERBOSE)
_NAMED_WITHIN = 40
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_PLAIN_WORD = re.compile(r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*|[A-Z]+)[0-9]{0,4}|[0-9]*")
# A value found under at least this many owners is a published example.
EXAMPLE_OWNERS = 5

_FOUND = "array<struct<start:int,kind:int,end:int,value:string,sure:boolean>>"


def _opaque(value: str) -> bool:
    """Letters and digits mixed at random: at least 3.5 bits a character."""
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= LEAST_BITS


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Candidates as (start, kind, end, value), sorted; positions in code points.

    Matches of a kind are taken leftmost first and do not overlap. Opaque strings
    count only outside the other kinds.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    known = sorted((s, e) for s, _, e, _ in found)
    at = 0
    for m in _OPAQUE.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if (at == len(known) or known[at][0] >= m.end()) and _opaque(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    found.sort()
    return found


def _readable(value: str) -> bool:
    """Addresses, paths, slugs and UUIDs: words and numbers held together by separators."""
    parts = re.split("[/_+=-]", _UUID.sub("-", value))
    return len(parts) > 1 and all(map(_PLAIN_WORD.fullmatch, parts))


def evident(text: str, spans: list[tuple[int, int, int, str]]) -> list[bool]:
    """Whether each of a text's sorted candidates is a credential by more than its randomness.

    The pattern kinds are. An opaque string is if it has an issuer's prefix, or if a
    word for credentials or another credential stands right before it, as in keys of
    several lines; readable ones such as paths are not.
    """
    sure, last = [], -1  # end of the last credential
    for start, kind, end, value in spans:
        known = kind < 3
        if not known and not _readable(value):
            between = text[last: start] if 0 <= last and start - last <= 3 else "-"
            known = (not any(c.isalnum() or c in "-/" for c in between) or bool(_ISSUED.match(value))
                     or bool(_NAMED.search(text[max(0, start - _NAMED_WITHIN): start])))
        if known:
            last = max(last, end)
        sure.append(known)
    return sure


def _scan(docs: DataFrame, owner: str, repository: str, carry: tuple[str, ...]) -> DataFrame:
    """Rows of ``docs`` with their candidates; values appear only as SHA-256 hashes."""
    keep = docs.select(*carry, F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("_repository"),
                       F.col("text").alias("_text"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                               ("value", pa.string()), ("sure", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(batch.num_columns - 1):
                text = text.as_py() or ""
                spans = find_secrets(text)
                found.append([{"start": s, "kind": k, "end": e, "value": hashlib.sha256(v.encode()).hexdigest(), "sure": sure}
                              for (s, k, e, v), sure in zip(spans, evident(text, spans))])
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], names=[*names, "_found"])

    return keep.mapInArrow(run, with_columns(keep.schema.fields[:-1], f"_found {_FOUND}")).withColumn("_row", F.monotonically_increasing_id())


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each value (columns value, owner, repository).

    Counts are formed level by level, so a value that fills a third of the corpus
    reaches a task as one row per owner.
    """
    return (candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n"))
            .groupBy("value", "owner").agg(F.count("n").alias("n"))
            .groupBy("value").agg(F.count("owner").alias("owners"), F.sum("n").alias("repositories")))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "source",
                 carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every row of ``docs`` (its ``carry`` columns) with ``spans``, sorted by start and kind.

    A span has start, kind (index into ``KINDS``), end, owners, repositories, and
    sure, which tells whether more than its randomness speaks for a credential.
    Opaque strings stay only if a single owner has them; the pattern kinds stay
    whatever their frequency, and their counts tell examples from live ones.
    A null text has no spans; a null owner or repository counts as one of its own.
    """
    rows = stored(_scan(docs, owner, repository, carry), "secret-candidates")
    each = rows.where(F.size("_found") > 0).select("_row", "_owner", "_repository", F.explode("_found").alias("c"))
    counts = ownership(each.select("c.value", F.col("_owner").alias("owner"), F.col("_repository").alias("repository")))
    spans = (each.select("_row", "c.*").join(counts, "value")
             .where((F.col("kind") < 3) | (F.col("owners") == 1))
             .groupBy("_row").agg(F.array_sort(F.collect_list(
                 F.struct("start", "kind", "end", "owners", "repositories", "sure"))).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    some = rows.where(F.size("_found") > 0).select("_row", *carry).join(spans, "_row", "left")
    return (some.select(*carry, F.coalesce("spans", none).alias("spans"))
            .unionByName(rows.where(F.size("_found") == 0).select(*carry, none.alias("spans"))))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets for every row of ``docs``, and how many look live."""
    docs = docs.withColumn("_section", F.concat_ws("/", "source", "lang"))
    found = scan_secrets(docs, "source", "_section")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda k: count(lambda s: s["kind"] == k)
    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        count(lambda s: s["owners"] < EXAMPLE_OWNERS).alias("n_live"),
        count(lambda s: s["owners"] >= EXAMPLE_OWNERS).alias("n_example"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the live-looking secrets of each text replaced by ``[secret]``.

    Values that many owners publish are examples and stay, and so do opaque strings
    that nothing shows to be credentials, such as paths and identifiers. Texts
    without secrets, and nulls, are returned as they are, and so are all columns but
    ``text`` and ``n_chars``, whatever their names.
    """
    found = scan_secrets(set_aside(docs, "source", "text"), "source", "source", ("text", "_rest"))
    live = F.filter("spans", lambda s: s["sure"] & (s["owners"] < EXAMPLE_OWNERS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(0), batch.column(2)):
                text, parts, at = text.as_py(), [], 0
                for span in spans.as_py():
                    # Spans may overlap; a later one then covers only what the earlier left.
                    if span["start"] >= at:
                        parts += [text[at: span["start"]], "[secret]"]
                    at = max(at, span["end"])
                texts.append("".join([*parts, text[at:]]) if parts else text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(1)], names=["text", "_rest"])

    places = F.transform(live, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    clean = found.select("text", "_rest", places.alias("places")).mapInArrow(run, found.select("text", "_rest").schema)
    columns = put_back(docs.columns)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("_rest.n_chars"))
        columns = put_back(docs.columns, n_chars=n_chars.cast(docs.schema["n_chars"].dataType))
    return clean.select(*columns)
