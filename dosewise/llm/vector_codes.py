"""Vector compression into one code per part, compared exactly in the integer Walsh-Hadamard domain."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.storage import stored
from dosewise.operators.broadcast import bounded_broadcast

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Scaled components beyond this, divided by a part's length, count as that, so that no sum leaves 64 bits.
MOST = 1 << 29
# Vectors compared with a codebook at once.
_ROWS = 256
# Coefficients between two looks at which entries are ruled out. Once only this share is
# left, they are followed one by one.
_STEP = 4
_FEW = 1 / 16


def walsh(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis (a power of two long), slowest changes first.

    Squared distances of transforms are those of the vectors times the length.
    """
    size = x.shape[-1]
    for half in (1 << i for i in range(size.bit_length() - 1)):
        pairs = x.reshape(*x.shape[:-1], size // (2 * half), 2, half)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack([a + b, a - b], -2).reshape(x.shape)
    return x[..., _sequency(size)]


def _sequency(size: int) -> np.ndarray:
    """Rows of the transform by their number of sign changes."""
    signs = np.array([[1]])
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equals) of each part, and the squared distance to it.

    Both are transformed. Squared differences are summed from the first coefficient
    on, which gives every entry a growing lower bound. The full distance to the most
    promising entry rules out all that pass it on the way.
    """
    width = 1 << max(parts.shape[1] - 1, 0).bit_length()
    pad = lambda x: walsh(np.pad(x, ((0, 0), (0, width - x.shape[1]))))
    entries, parts = pad(book), pad(parts)
    # Half as wide numbers, where all sums fit in them, take half the time.
    largest = max(int(np.abs(x).max(initial=0)) for x in (entries, parts))
    kind = np.int32 if width * (2 * largest) ** 2 < 1 << 31 else np.int64
    entries, parts = entries.astype(kind), parts.astype(kind)
    by_coefficient = np.ascontiguousarray(entries.T)
    best, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for first in range(0, len(parts), _ROWS):
        own = parts[first: first + _ROWS]
        sums = np.zeros((len(own), len(entries)), kind)
        difference = np.empty_like(sums)
        left, bound, at = np.ones_like(sums, bool), None, 0
        while at < width and left.mean() > _FEW:
            for i in range(at, min(at + _STEP, width)):
                np.subtract(own[:, i, None], by_coefficient[i], out=difference)
                np.multiply(difference, difference, out=difference)
                sums += difference
            if bound is None:
                bound = ((own - entries[np.argmin(sums, axis=1)]) ** 2).sum(axis=1)
            left = sums <= bound[:, None]
            at += _STEP
        row, entry = np.nonzero(left)
        sums = sums[row, entry]
        for at in range(at, width, _STEP):
            sums = sums + ((own[row, at: at + _STEP] - entries[entry, at: at + _STEP]) ** 2).sum(axis=1)
            near = sums <= bound[row]
            row, entry, sums = row[near], entry[near], sums[near]
        order = np.lexsort((entry, sums, row))
        chosen = order[np.diff(row[order], prepend=-1) != 0]
        best[first: first + _ROWS] = entry[chosen]
        error[first: first + _ROWS] = sums[chosen] // width
    return best, error


def _integers(vectors: pa.Array) -> np.ndarray:
    """Scaled integer components, one row per vector, padded to equal parts."""
    size = len(vectors[0])
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    most = MOST // -(-size // PARTS)
    whole = np.clip(np.floor(flat * SCALE), -most, most).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -size % PARTS)))


def whole_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The rows that take part, and the vectors of the smallest vec_ids among them.

    Left out are null and empty vectors, those with a null or non-finite component,
    and those of another length than the vector of the smallest vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    first = kept.orderBy("vec_id", "embedding").select("embedding").first()
    if first is None:
        return kept, np.zeros((0, PARTS), np.int64)
    kept = kept.where(F.size("embedding") == len(first.embedding))
    start = kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").limit(ENTRIES).collect()
    return kept, _integers(pa.array([r.embedding for r in start]))


def _moved(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    width = books[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, len(books[0]), width + 1), np.int64)
        for batch in batches:
            if len(batch):
                for part, (own, book) in enumerate(zip(np.split(_integers(batch.column(0)), PARTS, axis=1), books)):
                    np.add.at(sums[part], nearest_entries(own, book)[0], np.pad(own, ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "sums"])

    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)])
    rows = (vectors.select("embedding").mapInArrow(run, "part int, entry int, sums array<long>")
            .groupBy("part", "entry").agg(total.alias("sums")).collect())  # one row per entry at most
    books = [book.copy() for book in books]
    for row in rows:
        *sums, count = row.sums
        books[row.part][row.entry] = [s // count for s in sums]
    return books


def fit_codebooks(vectors: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part, moved ``rounds`` times from the parts of ``start``; all vectors count."""
    books = np.split(start, PARTS, axis=1)
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Rows of ``vectors`` (vec_id, label, embedding) with their code, two hex digits a part, and squared error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = [nearest_entries(own, book) for own, book in zip(np.split(_integers(batch.column(2)), PARTS, axis=1), books)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes]),
                 pa.array(sum(error for _, error in found), pa.int64())], names=["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select(F.col("vec_id").cast("long"), "label", "embedding").mapInArrow(
        run, f"vec_id long, label {label}, code string, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Fits codebooks on all vectors and encodes them.

    Returns per row that takes part (see :func:`whole_vectors`) its code and error,
    the summed error of its label (null is a label like others) and the digest of
    the codebooks. Codebooks start from the smallest vec_ids, each counted once;
    repeated rows are encoded again and weigh in the means. Other columns change
    nothing, and a table without usable vectors has no rows.
    """
    kept, start = whole_vectors(vectors)
    books = fit_codebooks(kept, start) if len(start) else []
    if not books:
        return (kept.select(F.col("vec_id").cast("long")).limit(0)
                .selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256"))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book.tolist() for x in entry).encode()).hexdigest()
    coded = stored(encode_vectors(kept, books), "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(of_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
