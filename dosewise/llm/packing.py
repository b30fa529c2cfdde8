"""Packing of tokenized documents into training sequences of several lengths."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 2048
TIERS = (2048, 1024, 512, 256)
END_ID = 1
# A gap of fewer ids than this stays padding; a larger one is filled with a cut piece.
LEAST_CUT = 32
# Documents are packed together until they hold this many ids.
POOL_IDS = 1 << 22
STEP_IDS = 64 * WINDOW
# Words remembered per worker; only speed depends on it.
WORDS_KEPT = 600_000

_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordIds(dict):
    """Ids of the text between two spaces, as little-endian unsigned 32-bit bytes.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its parts in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # Byte-level vocabularies write each byte as a printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(plain)]
        self.shown = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pa.array(ids, pa.uint32()).buffers()[1].to_pybytes()[: 4 * len(ids)] if ids else b""

    def __missing__(self, part: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        lower = part.lower()
        if "\n" in part:
            out = b"".join([self[x] for x in part.split("\n")])
        elif len(part) > 1 and part[-1] in ".," and _LATIN.fullmatch(part, 0, len(part) - 1):
            out = self[part[:-1]] + self[part[-1]]
        elif not _LATIN.fullmatch(part):
            out = self.whole(part) if part else b""
        elif lower != part:
            out = self[lower]
        else:
            word = part if part.isascii() else part.encode().decode("latin-1").translate(self.shown)
            out = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word)])
        self[part] = out
        return out

    def ids(self, text: str) -> bytes:
        if "<|" in text:  # special tokens are found in the text as a whole
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split(" ")))


class Shelf:
    """Pieces by length, with the longest one that fits a gap found in constant time."""

    def __init__(self):
        self.by_length: list[list] = [[] for _ in range(WINDOW + 1)]
        self.lengths = 0  # bit n is set while a piece of length n is left

    def put(self, piece: tuple) -> None:
        self.by_length[piece[2]].append(piece)
        self.lengths |= 1 << piece[2]

    def take(self, most: int) -> tuple | None:
        fits = self.lengths & ((2 << most) - 1)
        return self._pop(fits.bit_length() - 1) if fits else None

    def take_over(self, least: int) -> tuple | None:
        """The shortest piece longer than ``least``."""
        fits = self.lengths >> (least + 1)
        return self._pop(least + (fits & -fits).bit_length()) if fits else None

    def _pop(self, n: int) -> tuple:
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths &= ~(1 << n)
        return piece


def _fill(shelf: Shelf, size: int, least_cut: int) -> list[tuple]:
    """A sequence of ``size`` from the shelf: whole pieces, longest first, then one cut to the gap."""
    pieces, gap = [], size
    while gap and (piece := shelf.take(gap)):
        pieces.append(piece)
        gap -= piece[2]
    if gap >= least_cut and (piece := shelf.take_over(gap)):
        doc, start, length = piece
        pieces.append((doc, start, gap))
        shelf.put((doc, start + gap, length - gap))
    return pieces


def pack_pool(lengths: list[int]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Packs documents of the given lengths; returns (context size, pieces) per sequence.

    A piece is (document, start, length). Long documents fill whole windows.
    What is left is routed to the smallest tier that holds it: the longest tier's
    windows are filled up from the shorter tiers, then each shorter tier makes
    sequences of exactly its own size. The rest of the pool, less than the
    smallest tier, is cut at powers of two, which need no padding.
    """
    shelf, out = Shelf(), []
    for doc, n in enumerate(lengths):
        full = n - n % WINDOW
        out += [(WINDOW, [(doc, at, WINDOW)]) for at in range(0, full, WINDOW)]
        if n > full:
            shelf.put((doc, full, n - full))
    left = sum(n % WINDOW for n in lengths)
    for tier, below in zip(TIERS, (*TIERS[1:], 0)):
        # While pieces are left that no shorter tier holds whole.
        while left >= tier and shelf.lengths >> (below + 1):
            pieces = _fill(shelf, tier, LEAST_CUT if tier == WINDOW else 1)
            left -= sum(p[2] for p in pieces)
            out.append((tier, pieces))
    size = WINDOW
    while left:
        while size > left:
            size //= 2
        pieces = _fill(shelf, size, 1)
        left -= size
        out.append((size, pieces))
    return out


def _steps(sequences: list[tuple[int, list]]) -> list[int]:
    """Training step of each sequence: steps of one context size and like attention cost."""
    out = [0] * len(sequences)
    first = 0
    for tier in sorted({size for size, _ in sequences}, reverse=True):
        own = [i for i, (size, _) in enumerate(sequences) if size == tier]
        own.sort(key=lambda i: -sum(p[2] ** 2 for p in sequences[i][1]))
        n = -(-len(own) * tier // STEP_IDS)
        for rank, i in enumerate(own):  # dealt to and fro, so that each step gets long and short ones
            lap, at = divmod(rank, n)
            out[i] = first + (n - 1 - at if lap % 2 else at)
        first += n
    return out


SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, context int, step_id long")


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Packs every text of ``docs`` into sequences of at most 2048 ids.

    Returns one row per piece: where it starts in its document, its length and
    CRC-32, its sequence and place there, the sequence's context size and the
    training step it belongs to. A null text is packed as its end id alone; a
    repeated row is packed again. Each task packs the rows of its own input
    partition in pools of bounded size, so there is no shuffle and no row that
    meets all others, and a lost task is repeated alone.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        sequence = step = TaskContext.get().partitionId() << 32
        ids, pool, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, step
            made = pack_pool([len(b) // 4 for b in pool])
            steps = _steps(made)
            rows = []
            for (size, pieces), at_step in zip(made, steps):
                offset = 0
                for doc, start, length in pieces:
                    crc = zlib.crc32(pool[doc][4 * start: 4 * (start + length)])
                    rows.append((ids[doc], start, length, crc, len(pool[doc]) // 4, sequence, offset,
                                 size, step + at_step))
                    offset += length
                sequence += 1
            step += max(steps, default=-1) + 1
            kinds = (*[pa.int64()] * 7, pa.int32(), pa.int64())
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                pool.append(words.ids(text.as_py() or "") + END_ID.to_bytes(4, "little"))
                held += len(pool[-1]) // 4
                if held >= POOL_IDS:
                    yield packed()
                    ids, pool, held = [], [], 0
        if pool:
            yield packed()

    return docs.mapInArrow(run, SCHEMA)


_loaded: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    """The worker's tokenizer, kept between tasks."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
