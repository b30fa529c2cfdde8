"""Exact Jaccard join of texts on word shingles, with adaptive multi-match prefixes."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.operators.components import connected_components
from dosewise.llm.shingles import mixed, text_shingles
from dosewise.llm.tables import put_back, set_aside, with_columns
from dosewise.storage import stored

# Shingles are counted in this many buckets. The counts only order the shingles
# from rare to common, so collisions cost time and never a result.
BUCKET_BITS = 21
_PARTS = 64
# Longest prefixes ask for this many shared shingles.
MOST_MATCHES = 4


def sketch_words(percent: int) -> int:
    """64-bit words in the sketch of a set: enough to tell sets of about 1,000 shingles apart.

    The less alike linked sets may be, the more bits of their sketches may differ.
    """
    return max(1, round(72 * (100 - percent) / (100 + percent)))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """Number of texts per bucket of shingles, over all texts; its size is fixed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            held: list[np.ndarray] = []
            for own in text_shingles(batch.column(0), words):
                held.append(own)
            if held:
                counts += np.bincount(_bucket(np.concatenate(held)), minlength=len(counts))
        parts = [zlib.compress(p.tobytes(), 1) for p in np.split(counts, _PARTS)]
        task = TaskContext.get().partitionId() % 512
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_PARTS), pa.int32()), pa.array([task] * _PARTS, pa.int32()), pa.array(parts, pa.binary())],
            names=["part", "task", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(c), np.int64) for c in rows["counts"])
        return pd.DataFrame({"part": rows["part"][:1], "task": rows["task"][:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    schema = "part int, task int, counts binary"
    summed = (docs.select("text").mapInArrow(run, schema)
              .groupBy("part", "task").applyInPandas(add, schema).groupBy("part").applyInPandas(add, schema))
    rows = sorted((r.part, r.counts) for r in summed.collect())  # _PARTS rows
    return np.concatenate([np.frombuffer(zlib.decompress(c), np.int64) for _, c in rows])


def _sketch(hashes: np.ndarray, size: int) -> np.ndarray:
    """Whether an odd number of the set's shingles falls on each bit.

    A shingle that two sets share changes both sketches alike, so the sketches
    differ in no more bits than the sets do in shingles.
    """
    odd = np.bincount((hashes % np.uint64(64 * size)).astype(np.int64), minlength=64 * size) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _least_overlap(n: int, percent: int) -> int:
    """Fewest shingles that a set of ``n`` shares with any set it is linked to."""
    return -(-n * percent // 100)


def _prefix(counts: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """Prefix length of a set and the number of matches that this length asks for.

    ``counts`` are those of its rarest shingles. Each further match that is asked
    for lengthens the prefix by one shingle: worth it if the candidates that the
    longer prefix meets, shared out over the matches, are fewer.
    """
    short = n - _least_overlap(n, percent)
    options = range(1, min(MOST_MATCHES, n - short) + 1)
    met = np.cumsum(counts)
    matches = min(options, key=lambda k: (met[short + k - 1] / k ** 2, k))
    return short + matches, matches


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Stores ``docs`` with row number, set size, set digest, prefix and sketch of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(shingle_counts(docs, words), 1 << 31).astype(np.uint32))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            size, one, two, prefix, matches, weight, sketch = [], [], [], [], [], [], []
            for own in text_shingles(batch.column(at), words):
                size.append(len(own))
                one.append(int(own.sum(dtype=np.uint64).view(np.int64)) if len(own) else 0)
                two.append(int(mixed(own + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) if len(own) else 0)
                count = common[_bucket(own)]
                keep = len(own) and len(own) - _least_overlap(len(own), percent) + MOST_MATCHES
                order = np.lexsort((own, count))[:keep]
                length, k = _prefix(count[order].astype(np.float64), len(own), percent) if len(own) else (0, 0)
                prefix.append(own[order[:length]].view(np.int64))
                sketch.append(_sketch(own, sketch_words(percent)))
                matches.append(k)
                weight.append(int(np.log2(count[order[:length]] + 1.0).sum() * 1000 / max(length, 1)))
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.list_(pa.int64())
            new = [pa.array(c, k) for c, k in zip((size, one, two, prefix, matches, weight, sketch), kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *_OWN])

    return stored(docs.mapInArrow(run, with_columns(docs.schema.fields, "_size int, _one long, _two long, _prefix array<long>, "
                                                                        "_matches int, _weight int, _sketch array<long>"))
                  .withColumn("_row", F.monotonically_increasing_id()), "shingle-sets")


_OWN = ("_size", "_one", "_two", "_prefix", "_matches", "_weight", "_sketch")


def _may_link(a: Column, b: Column, most: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with at most ``most`` common shingles can be similar enough."""
    return (a + b) * percent <= (100 + percent) * F.least(a, b, most)


def _sketches_allow(a: str, b: str, sizes: Column, percent: int) -> Column:
    """Whether the sketches in columns ``a`` and ``b`` differ in few enough bits for a link."""
    differing = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(sketch_words(percent)))
    return differing * (100 + percent) <= sizes * (100 - percent)


def _linked(pairs: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets are similar enough.

    The texts travel to their pairs and are cut into shingles there: compressed
    text takes a fraction of the room of its hashes.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress(t.as_buffer() or b"", 1) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["_row", "text"])

    unpacked = lambda packed: pa.array([zlib.decompress(t.as_buffer()) for t in packed], pa.binary()).cast(pa.string())
    needed = pairs.select(F.explode(F.array("a", "b")).alias("_row")).distinct()
    texts = stored(rows.select("_row", "text").join(needed, "_row").mapInArrow(pack, "_row long, text binary"), "candidate-texts")
    side = lambda s: texts.select(F.col("_row").alias(s), F.col("text").alias(f"text_{s}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            # Pairs arrive in the order of b, so most have the same second text as the one before.
            known, own_b = None, None
            firsts = text_shingles(unpacked(batch.column(2)), words)
            for b, at, own_a in zip(batch.column(1).to_pylist(), range(len(batch)), firsts):
                if b != known:
                    known, own_b = b, next(text_shingles(unpacked(batch.column(3).slice(at, 1)), words))
                common = len(np.intersect1d(own_a, own_b, assume_unique=True))
                alike.append(common * 100 >= (len(own_a) + len(own_b) - common) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by links: Jaccard similarity of at least ``percent`` percent.

    Returns every row of ``docs`` with ``n_shingles``, ``group`` (a number that all
    texts of a connected group share) and ``component_id`` (smallest doc_id of the
    group). Texts without words, and nulls, are alone in their group. Repeated rows
    are copies like any others. Columns of ``docs`` with the new names are replaced.

    Equal sets are folded into one first. Each set then posts the rarest shingles
    that any linked set must share with it. In a first step every set is compared
    with the most typical holder of its shingles, which joins large groups of near
    copies at a cost in proportion to their size. In a second step all candidate
    pairs that are still in different groups are compared, so no link is missed;
    sketches of the sets rule out most of those that are not alike as they meet.
    """
    docs = docs.drop("n_shingles", "group", "component_id")
    names = docs.columns
    rows = _sets(docs, words, percent)
    filled = rows.where("_size > 0")
    classes = stored(filled.groupBy("_one", "_two", "_size").agg(
        F.min("_row").alias("_row"), F.min("doc_id").alias("least")), "equal-sets")

    # Postings of shingles that at least two sets hold. Shingles before a set's first
    # such posting occur in no set that shares a later one, so they bound the overlap.
    posted = (filled.select("_row", "_size", "_matches", "_weight", "_prefix")
              .join(classes.select("_row"), "_row")
              .select("_row", "_size", "_matches", "_weight", F.posexplode("_prefix").alias("at", "shingle")))
    of = Window.partitionBy("shingle")
    posts = (posted.withColumn("leader", F.first("_row").over(of.orderBy(F.desc("_weight"), "_row")))
             .withColumn("holders", F.count("*").over(of)).where("holders > 1"))
    posts = stored(posts.drop("holders", "_weight"), "postings")

    size = posts.select(F.col("_row").alias("leader"), F.col("_size").alias("size_b")).distinct()
    star = (posts.where("_row <> leader").groupBy("_row", "leader")
            .agg(F.count("*").alias("n"), F.max("at").alias("last"), F.first("_size").alias("size_a"))
            .join(size, "leader").where(_may_link(F.col("size_a"), F.col("size_b"), F.col("size_a") - F.col("last") - 1 + F.col("n"), percent))
            .groupBy("_row").agg(F.max(F.struct("n", "leader")).alias("m"))
            .select(F.col("_row").alias("a"), F.col("m.leader").alias("b")))
    sketched = lambda s: rows.select(F.col("_row").alias(s), F.col("_size").alias(f"_size_{s}"), F.col("_sketch").alias(f"_sketch_{s}"))
    star = star.join(sketched("a"), "a").join(sketched("b"), "b").where(
        _sketches_allow("_sketch_a", "_sketch_b", F.col("_size_a") + F.col("_size_b"), percent)).select("a", "b")
    near = stored(_linked(stored(star, "first-pairs"), rows, words, percent), "first-links")
    joined = connected_components(near)

    known = posts.groupBy("_row").agg(F.min("at").alias("lost")).join(
        joined.withColumnRenamed("node", "_row"), "_row", "left").select(
        "_row", "lost", F.coalesce("component", "_row").alias("component"))
    open_posts = posts.drop("leader").join(known, "_row")
    mixed_posts = open_posts.withColumns({"x": F.min("component").over(of), "y": F.max("component").over(of)}).where("x <> y").drop("x", "y")
    open_posts = stored(mixed_posts.join(rows.select("_row", "_sketch"), "_row"), "open-postings")
    side = lambda s: open_posts.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in (
        "_row", "_size", "_matches", "at", "lost", "component", "_sketch")])
    a, b = F.col("_size_a"), F.col("_size_b")
    # The smaller set shares more of itself, so fewer of its shingles need to be met.
    short = b - F.ceil(b * 2 * percent / (100 + percent)) + F.col("_matches_b")
    larger = (a > b) | ((a == b) & (F.col("_row_a") < F.col("_row_b")))
    # Up to the last shingle that two prefixes share, whatever they do not share is
    # missing from the other set as a whole.
    most = F.least(F.col("a_size") - F.col("last_a"), F.col("b_size") - F.col("last_b")) - 1 + F.col("n")
    rest = (side("a").join(side("b"), "shingle")
            .where(larger & (F.col("at_b") < short) & (F.col("component_a") != F.col("component_b"))
                   & _may_link(a, b, F.least(a - F.col("lost_a"), b - F.col("lost_b")), percent)
                   & _sketches_allow("_sketch_a", "_sketch_b", a + b, percent))
            .groupBy(F.col("_row_a").alias("a"), F.col("_row_b").alias("b"))
            .agg(F.count("*").alias("n"), F.min(F.least("_matches_a", "_matches_b")).alias("asked"),
                 F.max("at_a").alias("last_a"), F.max("at_b").alias("last_b"),
                 F.first("_size_a").alias("a_size"), F.first("_size_b").alias("b_size"))
            .where((F.col("n") >= F.col("asked")) & _may_link(F.col("a_size"), F.col("b_size"), most, percent)).select("a", "b"))
    links = near.unionByName(_linked(stored(rest, "further-pairs"), rows, words, percent))
    groups = stored(connected_components(links), "groups")

    numbered = classes.join(groups.withColumnRenamed("node", "_row"), "_row", "left").select(
        "_one", "_two", "_size", "least", F.coalesce("component", "_row").alias("group"))
    merged = (numbered.join(groups.select(F.col("component").alias("group")).distinct(), "group")
              .groupBy("group").agg(F.min("least").alias("smallest")))
    of_set = numbered.join(merged, "group", "left").select(
        "_one", "_two", "_size", "group", F.coalesce("smallest", "least").alias("component_id"))
    return (rows.join(of_set, ["_one", "_two", "_size"], "left").select(
        *names, F.col("_size").cast("long").alias("n_shingles"), F.coalesce("group", "_row").alias("group"),
        F.coalesce("component_id", "doc_id").alias("component_id"), F.col("_row").alias("row")))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Near copies at 90 percent of three-word shingles: set size and group of every document."""
    return similar_groups(docs.select("doc_id", "text"), 3, 90).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near copies: the one with the smallest doc_id.

    All columns are handed on unchanged, whatever their names.
    """
    groups = similar_groups(set_aside(docs, "doc_id", "text"), words, percent)
    kept = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("m"))
    return groups.join(kept.select(F.col("m.row").alias("row")), "row", "left_semi").select(*put_back(docs.columns))
