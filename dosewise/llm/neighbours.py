"""Approximate nearest neighbours with balanced posting lists and a graph of their centroids."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.storage import stored

# Vectors that centroids are fitted on, at most.
FIT_VECTORS = 50_000
# Vectors aimed at in a posting list, and most lists; beyond that, lists grow and are split.
LIST_SIZE = 400
MOST_LISTS = 1 << 14
# A vector is copied to lists whose centroid is at most this much farther than the nearest.
COPY_RATIO = 1.1
MOST_COPIES = 4
# Lists are searched up to this ratio of the nearest centroid's distance, and at least so many.
SEARCH_RATIO = 1.35
LEAST_LISTS = 16
# Rows of a posting list that one task compares with the list's queries.
SPLIT_SIZE = 20_000
_DEGREE = 32


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means whose clusters are kept alike in size by a penalty on full ones."""
    rng = np.random.default_rng(11)
    centroids = sample[rng.choice(len(sample), k, replace=False)].copy()
    penalty = np.zeros(k, np.float32)
    for _ in range(rounds):
        of = np.concatenate([np.argmax(part @ centroids.T - penalty, axis=1)
                             for part in np.array_split(sample, len(sample) // 4096 + 1)])
        size = np.bincount(of, minlength=k)
        penalty = np.maximum(penalty + 0.02 * (size * k / len(sample) - 1), 0).astype(np.float32)
        total = np.zeros_like(centroids)
        np.add.at(total, of, sample)
        empty = size == 0
        total[empty] = sample[rng.choice(len(sample), int(empty.sum()))]
        centroids = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-12)
    return centroids.astype(np.float32)


class CentroidGraph:
    """Neighbour graph of the centroids, searched greedily for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        k = len(centroids)
        near = np.concatenate([np.argsort(-(part @ centroids.T), axis=1)[:, : _DEGREE + 1]
                               for part in np.array_split(centroids, k // 1024 + 1)])
        # Far links let a search cross between regions.
        far = np.random.default_rng(5).integers(0, k, (k, 4))
        self.links = np.concatenate([near, far], axis=1)
        self.entries = np.linspace(0, k - 1, min(k, 64)).astype(int)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, with their cosines, best first."""
        k = len(self.centroids)
        width = min(width, k)
        seen = np.zeros((len(vectors), k), bool)
        rows = np.arange(len(vectors))[:, None]
        best = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        cosine = vectors @ self.centroids[self.entries].T
        seen[:, self.entries] = True
        opened = np.zeros((len(vectors), k), bool)
        for _ in range(64):
            order = np.argsort(-cosine, axis=1)[:, : max(width, 8)]
            best, cosine = np.take_along_axis(best, order, 1), np.take_along_axis(cosine, order, 1)
            # Each step opens the best centroids that have not been opened yet.
            rank = np.where(opened[rows, best], -2.0, cosine)
            step = np.argsort(-rank, axis=1)[:, :4]
            fresh = np.take_along_axis(rank, step, 1) > -2.0
            if not fresh.any():
                break
            nodes = np.take_along_axis(best, step, 1)
            opened[rows, nodes] = True
            to = self.links[nodes].reshape(len(vectors), -1)
            new = ~seen[rows, to] & np.repeat(fresh, self.links.shape[1], axis=1)
            seen[rows, to] |= new
            found = np.where(new, np.einsum("nd,nkd->nk", vectors, self.centroids[to]), -3.0)
            # A centroid reached twice in one step counts once.
            order = np.argsort(to, axis=1, kind="stable")
            twice = np.zeros_like(new)
            ahead = np.take_along_axis(to, order, 1)
            np.put_along_axis(twice, order[:, 1:], ahead[:, 1:] == ahead[:, :-1], 1)
            best = np.concatenate([best, to], axis=1)
            cosine = np.concatenate([cosine, np.where(twice, -3.0, found)], axis=1)
        return best[:, :width], cosine[:, :width]


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, zero, or broken by null or non-finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True))
        & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors by cosine for every row of ``queries``.

    Both have vec_id and embedding. Returns query_id, rank, vec_id and score; ties go
    to the smaller vec_id. Unusable vectors (null, zero, broken) take no part, nor do
    those whose length differs from the most frequent one. All usable vectors are in
    posting lists; only their centroids come from a bounded sample.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = _usable(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    if not sizes:
        return empty
    d, n = sizes
    rows = rows.where(F.size("embedding") == d)
    asked = _usable(queries).where(F.size("embedding") == d)
    # The smallest hashes are a random sample of fixed size.
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(FIT_VECTORS).select("embedding").toArrow()
    sample = _unit(_matrix(sample["embedding"].combine_chunks())).astype(np.float32)
    lists = max(1, min(MOST_LISTS, n // LIST_SIZE, len(sample) // 8))
    graph = spark.sparkContext.broadcast(CentroidGraph(fit_centroids(sample, lists)))

    def assign(ratio: float, least: int, most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 1024):
                    batch = whole.slice(at, 1024)
                    unit = _unit(_matrix(batch.column(1))).astype(np.float32)
                    found, cosine = graph.value.search(unit, most)
                    far = np.sqrt(np.maximum(2 - 2 * cosine, 0))
                    chosen = (far <= ratio * far[:, :1] + 1e-6) | (np.arange(found.shape[1]) < least)
                    row, column = np.nonzero(chosen & (cosine > -2))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                         pa.array(found[row, column].astype(np.int32))], names=["vec_id", "embedding", "list"])
        return run

    schema = "vec_id long, embedding array<double>, list int"
    posted = stored(rows.mapInArrow(assign(COPY_RATIO, 1, MOST_COPIES), schema), "posting-lists")
    wide = max(LEAST_LISTS, lists // 4)
    wanted = asked.mapInArrow(assign(SEARCH_RATIO, LEAST_LISTS, wide), schema)
    # Lists that outgrow a task are split by a hash; their queries go to every part.
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / SPLIT_SIZE).cast("int").alias("parts"))
    split = posted.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    wanted = wanted.join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            left = left.sort_values("vec_id")
            # Rows that repeat an id count as one vector, the most similar of them.
            ids, first = np.unique(left["vec_id"].to_numpy(), return_index=True)
            own = np.stack(left["embedding"].to_numpy())
            length = np.linalg.norm(own, axis=1)
            for query_id, vector in zip(right["vec_id"], right["embedding"]):
                score = np.maximum.reduceat(own @ vector / (length * np.linalg.norm(vector)), first)
                score[ids == query_id] = -np.inf
                best = np.argsort(-np.round(score, 12), kind="stable")[: k]
                out += [(query_id, ids[i], score[i]) for i in best if score[i] > -np.inf]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = (split.select("list", "part", "vec_id", "embedding").groupBy("list", "part")
             .cogroup(wanted.select("list", "part", "vec_id", "embedding").groupBy("list", "part"))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def every_fiftieth(vectors: DataFrame) -> DataFrame:
    """Nearest neighbours of the vectors whose id is divisible by 50, among all others."""
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
