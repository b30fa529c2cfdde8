"""SentencePiece byte-pair encoding by vectorised merge rounds over flat symbol arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.merging import merge_in_order

SPACE = "▁"
# Characters merged at once. A longer text is merged in stretches of about this size.
BLOCK_CHARS = 1 << 19
# Words of more symbols than this are merged one by one with a heap, since the number
# of rounds that a word takes can grow with its length.
LONG_WORD = 1024
# Stands for the end of a text among its characters.
_END = 0x110000
_SLOTS = 20
_NEVER = np.int32(1 << 30)


class PairTable:
    """Finds the piece that two symbols make, for whole arrays of pairs.

    A pair sits in the first of several hash tables where its slot was free.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(keys):
            _, first = np.unique(self._slot(keys, len(self.levels)), return_index=True)
            held, made = np.full(1 << _SLOTS, -1, np.int64), np.zeros(1 << _SLOTS, np.int32)
            slot = self._slot(keys[first], len(self.levels))
            held[slot], made[slot] = keys[first], values[first]
            self.levels.append((held, made))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]

    @staticmethod
    def _slot(keys: np.ndarray, level: int) -> np.ndarray:
        odd = np.uint64(0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * level & (1 << 64) - 1)
        return ((keys.astype(np.uint64) * odd) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def get(self, keys: np.ndarray, none: int) -> np.ndarray:
        out = np.full(len(keys), none, np.int32)
        at = np.arange(len(keys))
        for level, (held, made) in enumerate(self.levels):
            slot = self._slot(keys, level)
            found = held[slot]
            hit = found == keys
            out[at[hit]] = made[slot[hit]]
            on = ~hit & (found >= 0)
            keys, at = keys[on], at[on]
            if not len(keys):
                break
        return out


class PieceEncoder:
    """Encodes and decodes with the pieces of a byte-pair model with byte fallback.

    The model must take texts as they are: no normalisation, a space before each
    text, no white space removed.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.of_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(model.is_byte(int(i)) for i in self.of_byte) or model.normalize(" ﬁ  a") != "▁▁ﬁ▁▁a":
            raise ValueError(f"{path} has no byte pieces or changes texts before it encodes them")
        self.end = model.eos_id()
        own = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        symbol = {model.id_to_piece(i): i for i in own}
        # Characters that occur only inside longer pieces are symbols too.
        inner = sorted({c for piece in symbol for c in piece} - symbol.keys())
        pieces = dict(symbol)
        symbol |= {c: size + i for i, c in enumerate(inner)}
        self.size, self.none = size, size + len(inner)

        # Better scores are merged first; equal ones from left to right.
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in own}, reverse=True))}
        self.rank = np.full(self.none + 1, _NEVER, np.int32)
        for i in own:
            self.rank[i] = order[model.get_score(i)]
        pairs = [(symbol[p[:k]], symbol[p[k:]], i) for p, i in pieces.items() for k in range(1, len(p))
                 if p[:k] in symbol and p[k:] in symbol]
        left, right, made = np.array(pairs, np.int64).reshape(-1, 3).T
        self.pairs = PairTable(self._key(left, right), made.astype(np.int32))
        # A piece is calm if whatever it can become part of is merged later than itself.
        # Only then can all of its places in a word be merged at once.
        soonest = np.full(self.none + 1, _NEVER, np.int32)
        np.minimum.at(soonest, left, self.rank[made])
        np.minimum.at(soonest, right, self.rank[made])
        self.calm = soonest > self.rank

        # Which characters ever stand side by side in a piece: no merge spans any others.
        chars = sorted({c for p in pieces if len(p) > 1 for c in p})
        kind = {c: i + 1 for i, c in enumerate(chars)}
        self.kind = np.zeros(_END + 1, np.int32)
        self.kind[[ord(c) for c in chars]] = range(1, len(chars) + 1)
        self.joined = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        for p in pieces:
            for a, b in zip(p, p[1:]):
                self.joined[kind[a], kind[b]] = True
        self.of_char = np.full(_END + 1, -1, np.int32)
        for s, i in symbol.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i
        self.of_char[_END] = self.end

        text = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in own}
        text |= {int(i): bytes([b]) for b, i in enumerate(self.of_byte)}
        text[model.unk_id()] = " ⁇ ".encode()
        self.bytes = pa.array([text.get(i, b"") for i in range(size)], pa.large_binary())
        self.decimal = pa.array([str(i) for i in range(size)], pa.large_string())

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.none + 1) + right

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get(self._key(left, right), self.none)

    @lru_cache(1 << 16)
    def _made_by(self, a: int, b: int) -> int | None:
        made = int(self._pair(np.array([a]), np.array([b]))[0])
        return None if made == self.none else int(self.rank[made]) << 32 | made

    def merge(self, symbol: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merges the words that begin at ``starts``, all in common rounds.

        Each round finds the first-ranked pair of every word and merges it wherever
        it stands in the word, from the left where places overlap. Words without a
        pair leave the arrays. Returns an array as long as ``symbol``, with -1 where a
        symbol went into its left neighbour.
        """
        out = np.full(len(symbol), -1, np.int32)
        sizes = np.diff(starts, append=len(symbol))
        for word in np.flatnonzero(sizes > LONG_WORD):
            at = slice(starts[word], starts[word] + sizes[word])
            out[at] = merge_in_order(symbol[at].tolist(), self._made_by)
        single = sizes == 1
        out[starts[single]] = symbol[starts[single]]
        open_ = (sizes > 1) & (sizes <= LONG_WORD)
        at = np.flatnonzero(np.repeat(open_, sizes))
        symbol, sizes = symbol[at], sizes[open_]
        last = np.zeros(len(symbol), bool)
        last[np.cumsum(sizes) - 1] = True
        made = np.full(len(symbol), self.none, np.int32)
        inner = np.flatnonzero(~last)
        made[inner] = self._pair(symbol[inner], symbol[inner + 1])
        rank = self.rank[made]
        while len(symbol):
            least = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            if (least == _NEVER).any():
                done = np.repeat(least == _NEVER, sizes)
                out[at[done]] = symbol[done]
                symbol, at, last, made, rank = (x[~done] for x in (symbol, at, last, made, rank))
                sizes, least = sizes[least != _NEVER], least[least != _NEVER]
                if not len(symbol):
                    break
            word = np.repeat(np.arange(len(sizes)), sizes)
            hit = np.flatnonzero(rank == least[word])
            begins = np.diff(hit, prepend=-2) != 1
            begin = hit[np.maximum.accumulate(np.where(begins, np.arange(len(hit)), 0))]
            take = (hit - begin) % 2 == 0
            of = word[hit]
            restless = np.zeros(len(sizes), bool)
            restless[of[~self.calm[made[hit]]]] = True
            take &= ~restless[of] | (np.diff(of, prepend=-1) != 0)
            hit = hit[take]

            symbol[hit] = made[hit]
            last[hit] |= last[hit + 1]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            sizes = sizes - np.bincount(of[take], minlength=len(sizes))
            new = np.cumsum(keep)[hit] - 1
            symbol, at, last, made, rank = (x[keep] for x in (symbol, at, last, made, rank))
            made[new], rank[new] = self.none, _NEVER
            near = np.concatenate([new, new[new > 0] - 1])
            near = near[~last[near]]
            made[near] = self._pair(symbol[near], symbol[near + 1])
            rank[near] = self.rank[made[near]]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by the end id, and the number of ids up to each end."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        ends = np.cumsum([len(t) for t in marked], dtype=np.int64)
        chars = np.insert(np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32), ends, _END).astype(np.int64)
        ends += np.arange(len(texts))
        symbol, kind = self.of_char[chars], self.kind[chars]
        borders = np.flatnonzero(np.concatenate([[True], ~self.joined[kind[:-1], kind[1:]]])[: len(chars)])
        merged = np.empty(len(chars), np.int32)
        at = 0
        while at < len(borders):
            to = max(at + 1, int(np.searchsorted(borders, borders[at] + BLOCK_CHARS)))
            first, end = borders[at], borders[to] if to < len(borders) else len(chars)
            merged[first:end] = self.merge(symbol[first:end], borders[at:to] - first)
            at = to
        # A character that is no piece is written as the pieces of its bytes.
        spelled = (merged >= self.size) | ((merged == -1) & (symbol == -1))
        kept = np.flatnonzero((merged >= 0) | spelled)
        spelled, chars, merged = spelled[kept], chars[kept], merged[kept]
        length = np.where(spelled, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), 1)
        ids = np.repeat(merged, length)
        raw = chars[spelled].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(spelled, length)] = self.of_byte[np.frombuffer(raw, np.uint8)]
        return ids, np.cumsum(length)[np.searchsorted(kept, ends)] if len(texts) else ends

    def joined_by_text(self, values: pa.Array, ids: np.ndarray, ends: np.ndarray, between: str) -> pa.Array:
        """What ``values`` has for each id, joined per text."""
        offsets = pa.array(np.concatenate([[0], ends]), pa.int64())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, values.take(pa.array(ids))), pa.scalar(between, values.type))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each row of ids; control ids have none, faulty bytes become U+FFFD."""
        texts = self.joined_by_text(self.bytes, ids, ends, "")
        return [t.as_py().decode(errors="replace").removeprefix(" ") for t in texts]


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def encode_with_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the ids of its text, the end id included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for batch in batches:
            at = 0
            for texts in _blocks(batch.column(1)):
                ids, ends = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists], names=["doc_id", "ids"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def piece_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encodes every text of ``docs`` with the end id and decodes its ids again.

    Returns per row the number of ids, the SHA-256 of the ids (decimal, joined by
    spaces) and of the decoded text. A null text counts as empty, whose only id is
    the end; repeated rows and other columns change nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for texts in _blocks(batch.column(1)):
                ids, ends = encoder.encode(texts)
                counts += np.diff(ends, prepend=0).tolist()
                of_ids += [sha(x.as_buffer()) for x in encoder.joined_by_text(encoder.decimal, ids, ends, " ")]
                of_text += [sha(x.encode()) for x in encoder.decode(ids, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
