"""Ranking, vector codes and piece encoding against direct computations. All texts and vectors are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dosewise.llm import packing, pieces, ranking, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def own_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items):
    """Scores every document for every item."""
    held = [(i, Counter(own_terms(t))) for i, t in docs if own_terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in own_terms(text))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20], 1)]
    return sorted(out)


def test_best_documents_are_those_of_a_full_scan(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Über", "naïve", "日本", "x_y", "A1"]
    docs = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(1, 60)))) for i in range(1500)]
    docs += [(i, docs[3][1]) for i in range(2000, 2040)]  # more equal texts than there are ranks
    docs += [(3000, None), (3001, ""), (3002, "?!"), (3003, "w7," * 3000)]
    items = [(1, "w1 W1 über ÜBER w250"), (2, docs[3][1]), (3, None), (4, "absent"), (5, " ".join(words)), (6, "w7 w8 w7")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = ranking.rank_documents(df, spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == ranked(docs, items)
    assert ranking.rank_documents(df.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranking.rank_documents(df, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_queries_in_several_lots(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LOT_CHARS", 4)
    docs, items = [(i, f"a b{i % 3} c") for i in range(30)], [(1, "a b1"), (2, "b2 b0"), (3, "c b0")]
    got = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == ranked(docs, items)


def codes(rows):
    """Codebooks and codes by comparing every part with every entry, in plain integers."""
    kept = sorted((i, label, [math.floor(1024 * x) for x in v]) for i, label, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][2]) // 4
    parts = lambda v: [v[p * size: (p + 1) * size] for p in range(4)]
    books = [[parts(v)[p] for _, _, v in kept[:256]] for p in range(4)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            held = {}
            for _, _, v in kept:
                held.setdefault(nearest(parts(v)[p], book)[1], []).append(parts(v)[p])
            for k, own in held.items():
                book[k] = [sum(c) // len(own) for c in zip(*own)]
    found = [(i, label, [nearest(x, b) for x, b in zip(parts(v), books)]) for i, label, v in kept]
    by_label = Counter()
    for _, label, n in found:
        by_label[label] += sum(e for e, _ in n)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, bytes(k for _, k in n).hex(), sum(e for e, _ in n), by_label[label], digest) for i, label, n in found]


@pytest.mark.parametrize("size", [4, 12, 32])
def test_codes_are_those_of_a_full_comparison(spark, size):
    rng = np.random.default_rng(size)
    data = np.round(rng.normal(size=(400, size)), 2 if size > 4 else 1)  # rounded, so that distances tie
    rows = [(i, [None, 1, 2][i % 3], v.tolist()) for i, v in enumerate(data)]
    rows += [(900, 1, None), (901, 1, [float("nan")] * size), (902, 2, [None] * size), (903, 2, [float("inf")] * size)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    assert sorted(map(tuple, vector_codes.compress_vectors(df).collect())) == codes(rows)


def test_few_and_odd_vectors(spark):
    schema = "vec_id long, label string, embedding array<float>, code int"
    df = spark.createDataFrame([(1, "a", [1e30] * 8, 0), (2, "b", [0.5] * 8, 0), (2, "b", [0.5] * 8, 0), (3, None, [], 0)], schema)
    assert sorted((r.vec_id, r.code, r.error) for r in vector_codes.compress_vectors(df).collect()) == [
        (1, "00000000", 0), (2, "01010101", 0), (2, "01010101", 0)]
    assert vector_codes.compress_vectors(df.limit(0)).columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert vector_codes.compress_vectors(df.limit(0)).count() == 0


def test_transform_keeps_distances():
    x, y = np.random.default_rng(0).integers(-99, 99, (2, 50, 16))
    assert (((vector_codes.walsh(x) - vector_codes.walsh(y)) ** 2).sum(axis=1) == 16 * ((x - y) ** 2).sum(axis=1)).all()
    changes = (np.diff(np.sign(vector_codes.walsh(np.eye(16, dtype=int))), axis=0) != 0).sum(axis=0)
    assert changes.tolist() == list(range(16))


def test_pieces_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = packing.default_tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rng = random.Random(11)
    parts = ["a", "b", "e", "the", "ing", " ", "  ", "\n", "▁", "é", "日", "本", "́", "🙂", "12", "<s>", "</s>", "<0x0A>",
             "\0", "==", "ƿ", "한", "\U0010ffff"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    # Long words are merged in another way than short ones.
    texts += [None, "", " " * 3000, "a" * 3000, "=" * 900 + "etaoin" * 400, "".join(rng.choices("etaoinshr", k=5000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_eos=True)
        want.append((i, len(ids), sha(" ".join(map(str, ids))), sha(model.decode(ids))))
    assert sorted(map(tuple, pieces.piece_round_trip(df, path).collect())) == want
    assert [r.ids for r in pieces.encode_with_pieces(df.where("doc_id < 9"), path).orderBy("doc_id").collect()] == [
        model.encode(t, add_eos=True) for t in texts[:9]]
    assert pieces.piece_round_trip(df.limit(0), path).count() == 0
