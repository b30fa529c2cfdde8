"""Document fingerprints from spots: content words chained behind common words."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Very common words of English, German, French and Spanish; each one anchors a spot.
ANCHORS = frozenset("""
    the of and to in is was that for it with on be by this are from
    der die und das den von mit ist dem des nicht ein eine zu auf als
    le la les et des du que qui dans une pour est par sur avec au
    el los las y del en un por con una para se su al lo como
""".split())
# Words of this length anchor spots too, for texts that lack common words.
ANCHOR_LENGTH = 7
# Content words behind an anchor that make up its spot.
CHAIN = 2

_WORD = re.compile(r"[^\W_]+")




def spots(text: str) -> np.ndarray:
    """Sorted distinct 32-bit hashes of a text's spots.

    A spot is an anchor with the next content words behind it. The start of the
    text counts as an anchor, so that any text with a word has a spot. Where too
    many words follow each other without an anchor, as in code, tables or other
    languages, those with the smallest hash among their neighbours become anchors.
    So every word of a text is in one of its spots.
    """
    words = _WORD.findall(text.lower())
    if not words:
        return np.empty(0, np.uint32)
    content = [w for w in words if w not in ANCHORS]
    marks = [zlib.crc32(w.encode()) for w in content]
    found = {("", *content[:CHAIN])}
    at = 0  # content words so far
    free = 0  # words since the last common or long one
    for word in words:
        if word in ANCHORS:
            free = 0
            found.add((word, *content[at: at + CHAIN]))
            continue
        at += 1
        if len(word) == ANCHOR_LENGTH:
            free = 0
            found.add((word, *content[at: at + CHAIN]))
            continue
        free += 1
        if free > CHAIN:
            near = marks[at - CHAIN - 1: at]
            first = at - CHAIN - 1 + near.index(min(near))
            found.add(tuple(content[first: first + CHAIN + 1]))
    return np.unique(np.fromiter((zlib.crc32(" ".join(s).encode()) for s in found), np.uint32, len(found)))


def to_text(found: np.ndarray) -> str:
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two spot sets; two empty ones are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def with_following(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Deals ``docs`` (doc_id, text) to tasks in descending order of doc_id.

    Returns the columns part, extra, doc_id and text, sorted within each task. Each
    part ends with one extra row, the first of the part that follows, so that a
    task sees the successor of every row; the last part's is the very first row.
    Only ids and one range per part reach the driver, and texts move once.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.select(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 10_000).alias("q")).first().q or []
    cuts = sorted(set(cuts), reverse=True)
    # Part 0 holds the largest ids. An id equal to a cut belongs to the later part.
    part = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>"), lambda c: c >= F.col("id")))
    dealt = docs.withColumn("part", part)
    tops = [(r.part, r.id) for r in dealt.groupBy("part").agg(F.max("id").alias("id")).orderBy("part").collect()]
    before = {top: tops[i - 1][0] for i, (_, top) in enumerate(tops)}
    if not tops:
        return dealt.select("part", F.lit(False).alias("extra"), "doc_id", "text")
    lookup = F.create_map(*[F.lit(x) for top, to in before.items() for x in (top, to)])
    first = dealt.where(F.col("id").isin(list(before)))
    # Rows that repeat an id are ordered by a hash of their text; one of them is first.
    first = first.groupBy("id").agg(F.min_by(F.struct("doc_id", "text"), F.xxhash64("text")).alias("r"))
    extra = first.select(lookup[F.col("id")].alias("part"), F.lit(True).alias("extra"), F.lit(None).cast("long").alias("id"), "r.*")
    both = dealt.select("part", F.lit(False).alias("extra"), "id", "doc_id", "text").unionByName(extra)
    return (both.repartitionByRange(len(tops), "part")
            .sortWithinPartitions("part", "extra", F.desc("id"), F.xxhash64("text"))
            .select("part", "extra", "doc_id", "text"))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters of the text that follows."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of an edited copy, and how alike they and its successor are.

    Texts follow each other by descending doc_id, and the first follows the last; a
    null id comes last and a null text counts as empty. Of rows that repeat an id
    and text, each is followed by the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # (doc_id, text, spots), waiting for its successor
        for batch in batches:
            rows = []
            for extra, doc_id, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                text = text.as_py()
                own = spots(text)
                if held:
                    before, old, old_spots = held
                    edited = edited_text(old, text)
                    new = spots(edited)
                    rows.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), to_text(old_spots),
                                 to_text(new), likeness(old_spots, new), likeness(old_spots, own)))
                held = None if extra else (doc_id, text, own)
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    return with_following(docs).mapInArrow(run, SCHEMA)


def length_class(n: Column, percent: int) -> Column:
    """Sets that can reach ``percent`` percent similarity lie in one class or two neighbouring ones."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(100 / percent))).cast("int")


def similar_fingerprints(prints: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of different fingerprints that are at least ``percent`` percent alike.

    ``prints`` has doc_id and fingerprint. Equal fingerprints are folded into their
    smallest doc_id first. Fingerprints are partitioned by the number of their
    spots; inside a partition and its neighbour, two meet only if they share one of
    the few spots that similar sets must share. Returns a < b and their likeness.
    Empty and null fingerprints are like nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [from_text(x.as_py()).astype(np.int64) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "own"])

    sets = (prints.where("doc_id is not null and fingerprint <> ''").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
            .select("id", "fingerprint").mapInArrow(run, "id long, own array<long>")
            .withColumn("n", F.size("own")).withColumn("class", length_class(F.col("n"), percent)))
    prefix = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    posts = sets.select("id", "n", "class", F.explode(F.slice("own", F.lit(1), prefix)).alias("spot"))
    left = posts.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.explode(
        F.array(F.col("class"), F.col("class") + 1)).alias("class"), "spot")
    right = posts.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "class", "spot")
    pairs = (left.join(right, ["class", "spot"]).where((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))))
             .where(F.col("n_a") * 100 >= F.col("n_b") * percent).select("a", "b").distinct())
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("own").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("own").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    alike = common / (F.size("x") + F.size("y") - common)
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), alike.alias("likeness")).where(
        F.col("likeness") >= percent / 100)
