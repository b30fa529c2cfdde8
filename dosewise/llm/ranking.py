"""Highest-scoring documents of query texts, found by grouping documents by the terms they hold."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.storage import stored

BEST = 20
# Characters of query texts that are held at once; each further lot reads the documents again.
LOT_CHARS = 1 << 22
# Documents scored at once while the masks of a query are gone through.
_SCORED = 256
_LAST = np.iinfo(np.int64).max

# ASCII letters and digits and all other characters are parts of terms; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: how many, and those of the vocabulary with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # LOT_CHARS at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            ids, sizes, held, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                if words:
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    held.append(list(found))
                    counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "size", "terms", "counts"])

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, size long, terms array<int>, counts array<int>"), "postings")


class Block:
    """Documents of one batch with the score that each of their terms is worth."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        self.doc_id = batch.column(0).fill_null(_LAST).to_numpy()
        size = batch.column(1).to_numpy()
        lengths = np.diff(batch.column(2).offsets.to_numpy())
        self.first = np.cumsum(lengths) - lengths
        self.length = lengths
        self.term = batch.column(2).flatten().to_numpy()
        count = batch.column(3).flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(size)), lengths)
        discount = 75 + 25 * size * n_docs // n_terms
        self.worth = weights[self.term] * (1_000_000_000 * count // (1000 * count + 12 * discount[doc]))
        order = np.argsort(self.term, kind="stable")
        self.holders = doc[order]
        self.start = np.searchsorted(self.term[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.term, self.worth)

    def scores(self, docs: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Exact scores of documents that hold at least one term; ``repeats`` has the query's count of each term."""
        n = self.length[docs]
        starts = np.cumsum(n) - n
        at = np.repeat(self.first[docs] - starts, n) + np.arange(n.sum())
        return np.add.reduceat(self.worth[at] * repeats[self.term[at]], starts)

    def best(self, own: np.ndarray, repeats: np.ndarray, top: np.ndarray) -> np.ndarray:
        """The best documents of a query, as (score, doc_id), from ``top`` and this block.

        Documents are grouped by the mask of query terms that they hold. No document
        of a group can score more than its mask would with each term's highest worth
        here, so groups are scored from the highest such bound on, until no bound
        reaches the last of the best.
        """
        masks = np.zeros((len(self.doc_id), -(-len(own) // 64)), np.uint64)
        for bit, term in enumerate(own):
            masks[self.holders[self.start[term]: self.start[term + 1]], bit // 64] |= np.uint64(1 << bit % 64)
        if masks.shape[1] == 1:
            distinct, group = np.unique(masks[:, 0], return_inverse=True)
            distinct = distinct[:, None]
        else:
            distinct, group = np.unique(masks, axis=0, return_inverse=True)
        bound = np.zeros(len(distinct), np.int64)
        for bit, term in enumerate(own):
            held = (distinct[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64)
            bound += held * self.most[term] * repeats[term]
        limit = bound[group.ravel()]
        order = np.argsort(-limit, kind="stable")
        limit = limit[order]
        at = 0
        while at < len(order) and limit[at] > 0 and (len(top) < BEST or limit[at] >= top[-1, 0]):
            to = int(np.searchsorted(-limit, -limit[min(at + _SCORED, len(order)) - 1], "right"))  # whole groups
            docs = order[at:to] if limit[to - 1] > 0 else order[at:to][limit[at:to] > 0]
            top = np.concatenate([top, np.stack([self.scores(docs, repeats), self.doc_id[docs]], axis=1)])
            top = top[np.lexsort((top[:, 1], -top[:, 0]))][:BEST]
            at = to
        return top[top[:, 0] > 0]


def _rank_lot(docs: DataFrame, items: list[tuple[int | None, str | None]]) -> DataFrame:
    """The best documents for a lot of (item_id, text)."""
    queries = [Counter(terms(text)) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}
    postings = _postings(docs, vocabulary)
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the vocabulary at most
        held[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    wanted = [(np.array([vocabulary[t] for t in q], np.int64), np.array(list(q.values()), np.int64)) for q in queries]
    shared = docs.sparkSession.sparkContext.broadcast((weights, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        tops = [np.zeros((0, 2), np.int64) for _ in wanted]
        for batch in batches:
            if not len(batch):
                continue
            block = Block(batch, weights, n_docs, n_terms)
            repeats = np.zeros(len(weights), np.int64)
            for i, (own, times) in enumerate(wanted):
                if len(own):
                    repeats[own] = times
                    tops[i] = block.best(own, repeats, tops[i])
                    repeats[own] = 0
        item = np.repeat(np.arange(len(tops)), [len(t) for t in tops])
        score, doc_id = np.concatenate([np.zeros((0, 2), np.int64), *tops]).T
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int64()), pa.array(doc_id, mask=doc_id == _LAST), pa.array(score)], names=["item", "doc_id", "score"])

    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = (postings.mapInArrow(run, "item long, doc_id long, score long")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEST))
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")  # as many rows as the lot


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The highest-scoring documents (doc_id, text) for each of ``items`` (item_id, text).

    The score is an exact integer: a term's weight falls with the number of
    documents that hold it, and its repeats in a document count less and less, the
    sooner the longer the document is. Equal scores are ordered by doc_id.

    Null and empty texts hold no terms and are never found; an item without terms
    finds nothing. Repeated documents each take a rank. Repeated items count once,
    and items that share an id but not a text are ranked apart. Other columns
    change nothing. Items are read in lots of bounded size, so their number is free.
    """
    found, lot, chars = [], [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        lot.append((row.item_id, row.text))
        chars += len(row.text or "") + 1
        if chars >= LOT_CHARS:
            found.append(_rank_lot(docs, lot))
            lot, chars = [], 0
    if lot or not found:
        found.append(_rank_lot(docs, lot))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
