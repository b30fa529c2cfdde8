"""Byte-pair encoding with a lexicon of frequent words held as a minimal acyclic transducer."""

from __future__ import annotations

import hashlib
import json
import mmap
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.merging import merge_in_order
from dosewise.llm.tables import filesystem, new_folder, unique_name
from dosewise.storage import stored

LEXICON_WORDS = 1 << 17
# Text parts remembered per worker, and words counted before a task passes them
# on; only memory and speed depend on these.
PARTS_KEPT = 600_000
WORDS_HELD = 300_000
# Texts whose new words are looked up together.
TEXTS_AT_ONCE = 256
# Words of more bytes than this are merged with a heap.
LONG_WORD = 200

_SPACE = "\t-\r \x85\xa0  -     　"
# How the vocabulary's words are cut out of a text before merging.
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                       rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# A single space between two other characters always starts a new word.
_BORDER = re.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
_SPACES = re.compile(f"[{_SPACE}]")


class Vocabulary:
    """A byte-level merge vocabulary: ids of bytes, ranked merges, bytes of ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        # The file writes bytes as printable characters: most as themselves, the
        # others in order from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = [b for b in range(256) if b not in plain]
        shown = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
        byte = {c: b for b, c in shown.items()}
        self.of_byte = [ids[shown[b]] for b in range(256)]
        # Merges are tried by rank; a number holds the rank and, in its low bits, the merged id.
        self.merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.bytes = {i: bytes(byte[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: the pair of least rank is merged first, the leftmost of equals."""
        ids = [self.of_byte[b] for b in word]
        if len(ids) > LONG_WORD:
            return [i for i in merge_in_order(ids, lambda a, b: self.merges.get((a, b))) if i >= 0]
        none = 1 << 62
        get = self.merges.get
        ranks = list(map(get, zip(ids, ids[1:]), repeat(none)))
        while ranks:
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            ids[at: at + 2] = [best & 0xFFFFFFFF]
            del ranks[at]
            if at:
                ranks[at - 1] = get((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = get((ids[at], ids[at + 1]), none)
        return ids


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The transducer's file: words share prefixes and suffixes, outputs add up to a word's number.

    An arc has a key, its state and byte in one number, a target, and the number of
    words that sort before those behind it; the sum along a path is the word's place
    in the table of ids. Arcs are in the order of their keys.
    """
    order = sorted(words)
    register: dict[tuple, int] = {}
    done: list[tuple] = []  # per state: (final, arcs, words below)

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(done)
            done.append((*key, node[0] + sum(done[t][2] for _, t in node[1])))
        return register[key]

    path: list[list] = [[0, []]]  # the states along the last word, still open
    last = b""
    for word in order:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        while len(path) > same + 1:
            child = freeze(path.pop())
            path[-1][1].append((last[len(path) - 1], child))
        path += [[0, []] for _ in word[same:]]
        path[-1][0] = 1
        last = word
    while len(path) > 1:
        child = freeze(path.pop())
        path[-1][1].append((last[len(path) - 1], child))
    root = freeze(path.pop())

    key, target, skip = [], [], []
    for state, (final, arcs, _) in enumerate(done):
        before = final
        for byte, to in arcs:
            key.append(state << 8 | byte)
            target.append(to)
            skip.append(before)
            before += done[to][2]
    ids = [words[w] for w in order]
    tables = [np.array(x, np.uint32) for x in (
        key, target, skip, [d[0] for d in done], np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x])]
    return b"".join([np.array([root, *map(len, tables)], np.uint32).tobytes(), *(t.tobytes() for t in tables)])


class Lexicon:
    """Looks words up in a compiled lexicon, of which all workers of a machine share one copy."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, *sizes = np.frombuffer(self.data, np.uint32, 7).tolist()
        at, tables = 28, []
        for size in sizes:
            tables.append(np.frombuffer(self.data, np.uint32, size, at) if size else np.zeros(0, np.uint32))
            at += 4 * size
        self.key, self.target, self.skip, self.final, self.start, self.ids = tables

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """Ids of each word, or None. All words follow their arcs in common steps, one byte at a time."""
        sizes = np.array([len(w) for w in words], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.uint32)
        first = np.cumsum(sizes) - sizes
        state, number = np.full(len(words), self.root, np.uint32), np.zeros(len(words), np.int64)
        found = np.full(len(words), len(self.key) > 0)
        at, step = np.flatnonzero(found & (sizes > 0)), 0
        while len(at):
            key = state[at] << np.uint32(8) | text[first[at] + step]
            arc = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            hit = self.key[arc] == key
            found[at[~hit]] = False
            at, arc = at[hit], arc[hit]
            state[at] = self.target[arc]
            number[at] += self.skip[arc]
            step += 1
            at = at[sizes[at] > step]
        found[found] = self.final[state[found]] > 0
        ends = zip(found.tolist(), self.start[np.where(found, number, 0)].tolist(),
                   self.start[np.where(found, number + 1, 0)].tolist())
        ids = self.ids
        return [ids[a:b].tolist() if known else None for known, a, b in ends]


class Irregular(Exception):
    """A part that begins or ends with white space, which the text's other parts could join."""


def _words_of(part: str) -> list[str]:
    """Words of a part behind a space. Most are letters alone, or letters and one mark."""
    if part.isalpha():
        return [" " + part]
    if part[-1] in ".,;:!?" and part[:-1].isalpha():
        return [" " + part[:-1], part[-1]]
    return _WORDS.findall(" " + part)


class Encoder(dict):
    """Ids, as decimal text, of the parts between single spaces."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.token = {str(i): b for i, b in vocabulary.bytes.items()}
        self.ids_of: dict[str, str] = {}

    def learn(self, texts: list[list[str]]) -> None:
        """Encodes the new parts of ``texts``, which are cut at spaces; all new words are looked up at once.

        The lexicon lacks some words; these are merged.
        """
        if len(self) >= PARTS_KEPT:
            self.clear()
        if len(self.ids_of) >= WORDS_HELD:
            self.ids_of.clear()
        new = set(chain.from_iterable(texts)).difference(self)
        parts = {part: _words_of(part) for part in new if part and not (_SPACES.match(part) or _SPACES.match(part[-1]))}
        known = self.ids_of
        words = [w for w in {w for own in parts.values() for w in own} if w not in known]
        raw = [w.encode() for w in words]
        merge = self.vocabulary.merge
        for word, own, ids in zip(words, raw, self.lexicon.find(raw)):
            known[word] = ",".join(map(str, ids or merge(own)))
        for part, own in parts.items():
            self[part] = known[own[0]] if len(own) == 1 else ",".join([known[w] for w in own])

    def words(self, text: str) -> str:
        out = []
        for word in _WORDS.findall(text):
            ids = self.ids_of.get(word)
            if ids is None:
                ids = self.ids_of[word] = ",".join(map(str, self.vocabulary.merge(word.encode())))
            out.append(ids)
        return ",".join(out)

    def __missing__(self, part: str) -> str:
        if not part or _SPACES.match(part) or _SPACES.match(part[-1]):
            raise Irregular
        out = self[part] = self.words(" " + part)
        return out

    def encode(self, text: str, parts: list[str] | None = None) -> str:
        """Ids of a text, joined by commas; ``parts`` is the text cut at spaces, if that is at hand."""
        for token, i in self.vocabulary.special.items():
            if token in text:
                first, *rest = map(self.encode, text.split(token))
                return ",".join([x for x in (first, *(y for part in rest for y in (str(i), part))) if x])
        if not text:
            return ""
        first, *rest = parts or text.split(" ")
        try:
            if rest and (not first or _SPACES.match(first[-1])):
                raise Irregular
            return ",".join([self.words(first), *map(self.__getitem__, rest)])
        except Irregular:
            first, *rest = _BORDER.split(text)
            return ",".join([self.words(first), *(self.words(" " + x) for x in rest)])

    def decode(self, ids: str) -> str:
        return b"".join(map(self.token.__getitem__, ids.split(","))).decode(errors="replace") if ids else ""


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS) -> DataFrame:
    """The most frequent words of all texts with their counts, ``n`` at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words: Counter = Counter()
            for part, k in seen.items():
                if (word := part.strip("\n.,;:!?()\"'")).isalpha():
                    words[word] += k
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or "").split(" "))
                if len(seen) > WORDS_HELD:
                    yield counted()
        yield counted()

    counts = stored(docs.select("text").mapInArrow(run, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # The words from some frequency on, by a histogram of frequencies: a sort for the
    # first n would send n words of every partition to the driver.
    level = F.floor(F.log2("n") * 16)
    size, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        size += row["count"]
        if size > n:
            break
        least = row.level
    return counts.where(level >= least) if least is not None else counts.limit(0)


def publish_lexicon(docs: DataFrame, tokenizer_path: str, n: int = LEXICON_WORDS) -> str:
    """Compiles the corpus's frequent words and sends the file to every executor; returns its name."""
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    words = [" " + row.word for row in frequent_words(docs, n).collect()]  # n rows at most
    data = compile_lexicon({w.encode(): vocabulary.merge(w.encode()) for w in words})
    name = unique_name(".lexicon")
    folder = new_folder(spark, "lexicon")
    fs, path = filesystem(folder)
    with fs.open_output_stream(f"{path}/{name}") as f:
        f.write(data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


_encoders: dict[tuple[str, str], Encoder] = {}


def _encoder(tokenizer_path: str, lexicon: str) -> Encoder:
    key = tokenizer_path, lexicon
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(Vocabulary(tokenizer_path), Lexicon(SparkFiles.get(lexicon)))
    return _encoders[key]


def encode_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encodes every text of ``docs`` and decodes its ids again.

    Returns per row the number of ids, the SHA-256 of the ids (decimal, joined by
    commas) and of the decoded text. A null text counts as empty.
    """
    lexicon = publish_lexicon(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path, lexicon)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [text.as_py() or "" for text in batch.column(1).slice(first, TEXTS_AT_ONCE)]
                parts = [text.split(" ") for text in texts]
                encoder.learn(parts)
                for ids in map(encoder.encode, texts, parts):
                    rows.append((ids.count(",") + 1 if ids else 0, sha(ids), sha(encoder.decode(ids))))
            n, of_ids, of_text = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
