"""Toxicity: maximum-scoring passages of token log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.tables import with_columns

# Labelled texts that the model is fitted on, at most; chosen by a hash of the id.
FIT_ROWS = 20_000
BUCKETS = 1 << 20
# Word beginnings whose evidence informs that of longer ones.
STEMS = (3, 4, 5, 6, 7, 8)
# Strength, in texts, of what a shorter beginning says about a longer one.
PRIOR = 2.0
# Subtracted from every token's log-odds, so that ordinary text scores below zero.
DRIFT = 0.7
WORDS_KEPT = 300_000
_EDGES = ".,;:!?()[]\"'|*#%$&-"


def _features(word: str) -> list[int]:
    """Buckets of a word's beginnings, shortest first, then of the word itself."""
    word = word.strip(_EDGES)
    parts = [word[:n] for n in STEMS if n < len(word)] if word else []
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts] + [zlib.crc32(f"{word}$".encode()) % BUCKETS]


class TokenScores(dict):
    """Log-odds of each word for toxic against other texts, less the drift.

    The share of toxic texts among those with a word has a Dirichlet prior centred
    on the share of the other words that begin alike, which in turn has one from
    those that share a shorter beginning, down to the share among all texts.
    """

    def __init__(self, toxic: np.ndarray, texts: np.ndarray, base: float):
        super().__init__()
        self.toxic, self.texts, self.base = toxic, texts, base

    def __missing__(self, word: str) -> float:
        if len(self) >= WORDS_KEPT:
            self.clear()
        share = self.base
        own = _features(word)
        toxic, texts = self.toxic[own].tolist(), self.texts[own].tolist()
        for t, n, t_longer, n_longer in zip(toxic, texts, (*toxic[1:], 0), (*texts[1:], 0)):
            n = max(n - n_longer, 0)
            share = (min(max(t - t_longer, 0), n) + PRIOR * share) / (n + PRIOR)
        odds = math.log(share / (1 - share)) - math.log(self.base / (1 - self.base))
        self[word] = odds - DRIFT
        return odds - DRIFT


def passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, start, end), in one pass over the tokens.

    A segment is kept as a candidate with the running totals before and after it.
    A new one is joined with earlier ones as long as the whole scores more than
    its parts; each token is joined at most once.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # [total before, total after, start, end, earlier candidate with a lower total before]
    for i in np.flatnonzero(scores > 0).tolist():
        new = [float(total[i]), float(total[i + 1]), i, i + 1, -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= new[0]:
                j = found[j][4]
            if j < 0 or found[j][1] >= new[1]:
                new[4] = j
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3], -1]
            del found[j:]
    return [(right - left, start, end) for left, right, start, end, _ in found]


@dataclass
class ToxicityModel:
    """Everything a task needs to score a text; its size does not depend on the corpus."""

    toxic: np.ndarray
    texts: np.ndarray
    base: float
    decay: float = 1.0
    scale: float = 1.0
    usual: float = 0.0
    spread: float = 1.0
    weights: tuple[float, ...] = (1.0, 0.0, -3.0)

    def evidence(self, found: list[float], n: int) -> tuple[float, float]:
        """What a text's passage scores say beyond chance.

        First, how far single passages exceed the best one that chance gives in
        ``n`` tokens, summed; second, how unusual the sum over all passages is.
        """
        chance = math.log(max(self.scale * max(n, 1), 1e-9))
        single = sum(max(0.0, self.decay * s - chance) for s in found)
        return min(single, 40.0), min((sum(found) - self.usual * n) / (self.spread * math.sqrt(n + 10)), 40.0)

    def probability(self, evidence: tuple[float, float]) -> float:
        x = sum(w * e for w, e in zip(self.weights, (*evidence, 1.0)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _token_scores(text: str | None, scores: TokenScores) -> np.ndarray:
    words = (text or "").lower().split()
    return np.fromiter(map(scores.__getitem__, words), float, len(words))


def _counts(train: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Per feature bucket the number of toxic and of all texts that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                own = {f for w in set((text.as_py() or "").lower().split()) for f in _features(w)}
                texts[int(toxic), np.fromiter(own, np.int64, len(own))] += 1
        seen = np.flatnonzero(texts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(texts[1, seen]), pa.array(texts.sum(axis=0, dtype=np.int32)[seen])],
                                         names=["feature", "toxic", "texts"])

    counted = (train.select("text", "toxic").mapInArrow(run, "feature long, toxic int, texts int")
               .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).toArrow())
    out = np.zeros((2, BUCKETS), np.float32)  # filled from BUCKETS rows at most
    at = counted["feature"].to_numpy()
    out[0, at], out[1, at] = counted["toxic"].to_numpy(), counted["texts"].to_numpy()
    return out[0], out[1]


def _calibrate(model: ToxicityModel, rows: list[tuple[bool, int, list[float]]], tokens: np.ndarray) -> None:
    """Sets what harmless texts reach by chance, then the weights of the evidence.

    The best score of random text follows an extreme-value distribution. Its decay
    solves E[exp(decay * score)] = 1 over the ``tokens`` of harmless texts; the
    scale makes their expected number of chance passages average one.
    """
    mean = lambda x: float(np.mean(np.exp(np.minimum(x * tokens, 50.0))))
    low, high = 0.0, 1.0
    while high < 64 and mean(high) < 1:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    model.decay = max((low + high) / 2, 0.05)
    clean = [(n, found) for toxic, n, found in rows if not toxic]
    if not clean or len(clean) == len(rows):
        return
    size = np.array([n for n, _ in clean], float)
    sums = np.array([sum(found) for _, found in clean])
    model.scale = len(clean) / max(float(np.sum(size * np.exp([-model.decay * max(f, default=0.0) for _, f in clean]))), 1e-9)
    model.usual = float(sums.sum() / max(size.sum(), 1))
    # The middle deviation is not moved by a few mislabelled texts.
    model.spread = 1.5 * float(np.median(np.abs(sums - model.usual * size) / np.sqrt(size + 10))) + 1e-3
    x = np.array([(*model.evidence(found, n), 1.0) for _, n, found in rows])
    model.weights = tuple(_logistic(x, np.array([float(r[0]) for r in rows])))


def _logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Weights of a logistic fit with a small penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([0.05] * len(w))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fits the model on at most ``fit_rows`` labelled texts.

    ``labels`` has doc_id and toxic; null and repeated labels are resolved first
    (toxic if any label of the id says so). Without labelled texts of both classes
    every score is the same.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    # Copies of one text would count as independent evidence.
    train = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .groupBy(F.xxhash64("text").alias("part")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))
    toxic, texts = _counts(train)
    totals = train.agg(F.count("*").alias("n"), F.sum(F.col("toxic").cast("int")).alias("toxic")).first()
    model = ToxicityModel(toxic, texts, ((totals.toxic or 0) + 0.5) / (totals.n + 1.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A text must not be scored by its own label. It adds one to the counts of
        # each of its features, so taking that one off again leaves it out.
        m = shared.value
        without = [TokenScores(np.maximum(m.toxic - label, 0), np.maximum(m.texts - 1, 0), m.base) for label in (0, 1)]
        for batch in batches:
            rows = []
            for text, is_toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                own_scores = _token_scores(text.as_py(), without[is_toxic])
                best = [s for s, _, _ in passages(own_scores)]
                rows.append((is_toxic, len(own_scores), best, np.histogram(own_scores, _GRID)[0].tolist()))
            kinds = pa.bool_(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k) for k in kinds], names=["toxic", "n", "best", "tokens"])

    rows = train.select("text", "toxic").mapInArrow(
        run, "toxic boolean, n long, best array<double>, tokens array<long>").collect()  # fit_rows at most
    clean = np.sum([r.tokens for r in rows if not r.toxic] or [np.ones(len(_GRID) - 1)], axis=0)
    share = np.ceil(clean / max(clean.sum() / 1e5, 1)).astype(int)
    _calibrate(model, [(r.toxic, r.n, r.best) for r in rows], np.repeat((_GRID[1:] + _GRID[:-1]) / 2, share))
    return model


_GRID = np.linspace(-12.0, 12.0, 241)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` and ``toxic_passages`` (start and end in words).

    Whole texts are scored. A null or empty text has no passages and gets the
    lowest score. Columns of ``docs`` with these names are replaced.
    """
    new = ("score", "predicted", "toxic_passages")
    docs = docs.drop(*new)
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        scores = TokenScores(m.toxic, m.texts, m.base)
        for batch in batches:
            result, marked = [], []
            for text in batch.column(at):
                own = _token_scores(text.as_py(), scores)
                found = passages(own)
                chance = math.log(max(m.scale * max(len(own), 1), 1e-9))
                result.append(m.probability(m.evidence([s for s, _, _ in found], len(own))))
                marked.append([{"start": a, "end": b, "score": s} for s, a, b in found if m.decay * s > chance])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(result, pa.float64()), pa.array([int(s >= threshold) for s in result], pa.int32()),
                 pa.array(marked, spans)], names=[*batch.schema.names, *new])

    return docs.mapInArrow(run, with_columns(
        docs.schema.fields, "score double, predicted int, toxic_passages array<struct<start:int,end:int,score:double>>"))


def held_out(doc_id: str = "doc_id"):
    """Rows whose labels are never learnt from: CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every row of ``docs``, learnt from the labels that are not held out."""
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted",
        F.size("toxic_passages").cast("long").alias("n_passages"))
